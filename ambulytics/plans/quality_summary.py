"""One data-quality summary per load across the raw feeds.

Every check is a count of rows, repeats included, and every check is always
reported (0 when clean). Rule counts come from one pass over the incidents;
repeated keys and orphan references are counted per key value first, so a
hot key or hospital costs one row per task before any shuffle.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ambulytics.operators.quality import INCIDENT_RULES, parse_incident_fields, rule_breaks


def _rows_with_repeated_key(df: DataFrame, key: str) -> DataFrame:
    counts = df.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("n"))
    return counts.agg(F.coalesce(F.sum(F.when(F.col("n") > 1, F.col("n"))), F.lit(0)).alias("violations"))


def _orphan_rows(child: DataFrame, key: str, parent: DataFrame, parent_key: str) -> DataFrame:
    counts = child.where(F.col(key).isNotNull()).groupBy(F.col(key).alias("__k")).agg(F.count(F.lit(1)).alias("n"))
    parents = parent.select(F.col(parent_key).alias("__k")).where(F.col("__k").isNotNull()).distinct()
    orphans = counts.join(parents, "__k", "left_anti")
    return orphans.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("violations"))


def _named(df: DataFrame, name: str) -> DataFrame:
    return df.select(F.lit(name).alias("check_name"), F.col("violations").cast("long").alias("violations"))


def load_quality_summary(incidents: DataFrame, hospitals: DataFrame, staff: DataFrame, events: DataFrame) -> DataFrame:
    """check_name, violations: one row per load rule, repeated key and orphan reference check."""
    breaks = rule_breaks()
    rules = parse_incident_fields(incidents).agg(
        *[F.count_if(breaks[r]).alias(r) for r in INCIDENT_RULES], F.count(F.lit(1)).alias("total_incidents")
    )
    names = [*INCIDENT_RULES, "total_incidents"]
    per_rule = rules.select(
        F.inline(
            F.array(*[F.struct(F.lit(n).alias("check_name"), F.col(n).cast("long").alias("violations")) for n in names])
        )
    )
    parts = [
        per_rule,
        _named(_rows_with_repeated_key(incidents, "incident_id"), "duplicate_incident_id"),
        _named(_rows_with_repeated_key(events, "event_id"), "duplicate_event_id"),
        _named(_orphan_rows(incidents, "hospital_id", hospitals, "hospital_id"), "orphan_incident_hospital"),
        _named(_orphan_rows(staff, "hospital_id", hospitals, "hospital_id"), "orphan_staff_hospital"),
        _named(_orphan_rows(events, "incident_id", incidents, "incident_id"), "orphan_event_incident"),
    ]
    return reduce(DataFrame.unionByName, parts)

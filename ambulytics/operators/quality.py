"""Load rules and integrity checks, computed as ordinary Spark jobs.

The incident feed's load rules decide which rows are valid: the three
timestamps must follow the feed layout and name a real time, the metadata
must be one usable JSON value, and the incident type must be present.
Integrity checks that a database would enforce on insert (unique keys,
references, NOT NULL, text lengths) are reported as violations instead.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ambulytics.functions.jsonvalue import strict_json
from ambulytics.functions.timestamps import parse_feed_timestamp

TIMESTAMP_COLUMNS = ("incident_ts", "response_start_ts", "response_end_ts")

# Rule names, in report order: each is named by the column it checks.
INCIDENT_RULES = ("incident_ts", "response_start_ts", "response_end_ts", "metadata_json", "incident_type")

# Parsed companions of the raw columns, added by parse_incident_fields.
PARSED = {
    "incident_ts": "event_ts",
    "response_start_ts": "response_start_parsed",
    "response_end_ts": "response_end_parsed",
    "metadata_json": "metadata_value",
}


def parse_incident_fields(incidents: DataFrame) -> DataFrame:
    """Add the parsed times (zone-less) and the metadata's JSON value, each parsed once."""
    return incidents.select(
        "*",
        *[parse_feed_timestamp(raw).alias(PARSED[raw]) for raw in TIMESTAMP_COLUMNS],
        strict_json("metadata_json").alias(PARSED["metadata_json"]),
    )


def rule_breaks() -> dict[str, Column]:
    """For each load rule, a condition on parsed rows that is true when the row breaks it.

    A JSON ``null`` text parses to a variant holding null, which is a usable
    value; only unusable text gives SQL null.
    """
    breaks = {raw: F.col(parsed).isNull() for raw, parsed in PARSED.items()}
    breaks["incident_type"] = F.col("incident_type").isNull()
    return breaks


def with_broken_rules(parsed: DataFrame) -> DataFrame:
    """Add ``broken_rules``: the names of the load rules a parsed row breaks, empty when valid."""
    rules = F.filter(
        F.array(*[F.when(cond, F.lit(rule)) for rule, cond in rule_breaks().items()]),
        lambda x: x.isNotNull(),
    )
    return parsed.withColumn("broken_rules", rules)


def incident_rule_violations(incidents: DataFrame) -> DataFrame:
    """One row per incidents row and rule it breaks: incident_id, rule, bad_value (raw text)."""
    broken = F.array(
        *[
            F.when(cond, F.struct(F.lit(rule).alias("rule"), F.col(rule).cast("string").alias("bad_value")))
            for rule, cond in rule_breaks().items()
        ]
    )
    return parse_incident_fields(incidents).select(
        "incident_id", F.explode(F.filter(broken, lambda x: x.isNotNull())).alias("v")
    ).select("incident_id", "v.rule", "v.bad_value")


def _key_text(c: str) -> Column:
    return F.col(c).cast("string")


def duplicate_keys(df: DataFrame, table_name: str, key: str) -> DataFrame:
    """Key values found in more than one row: table_name, key_column, key_value, occurrences.

    The count is partially aggregated before the shuffle, so a hot key costs
    one row per task, not one per occurrence. Null keys are never reported.
    """
    return (
        df.where(F.col(key).isNotNull())
        .groupBy(key)
        .agg(F.count(F.lit(1)).alias("occurrences"))
        .where(F.col("occurrences") > 1)
        .select(
            F.lit(table_name).alias("table_name"),
            F.lit(key).alias("key_column"),
            _key_text(key).alias("key_value"),
            "occurrences",
        )
    )


def orphan_keys(child: DataFrame, child_name: str, key: str, parent: DataFrame, parent_name: str, parent_key: str) -> DataFrame:
    """Child values with no parent row: child, parent, key_value, child_rows.

    Child values are counted first, so the anti join sees each value once
    however skewed the child is. Null child values are never orphans.
    """
    counted = (
        child.where(F.col(key).isNotNull())
        .groupBy(F.col(key).alias("__key"))
        .agg(F.count(F.lit(1)).alias("child_rows"))
    )
    parents = parent.select(F.col(parent_key).alias("__key")).where(F.col("__key").isNotNull()).distinct()
    return counted.join(parents, "__key", "left_anti").select(
        F.lit(f"{child_name}.{key}").alias("child"),
        F.lit(f"{parent_name}.{parent_key}").alias("parent"),
        F.col("__key").cast("string").alias("key_value"),
        "child_rows",
    )


@dataclass(frozen=True)
class ColumnRule:
    """A declared column rule: NOT NULL, or a maximum text length in code points."""

    table_name: str
    column_name: str
    rule: str  # "not_null" or "max_length"
    max_length: int | None = None

    def breaks(self) -> Column:
        c = F.col(self.column_name)
        if self.rule == "not_null":
            return c.isNull()
        # char_length counts Unicode code points; a null never breaks a length rule.
        return F.coalesce(F.char_length(c) > self.max_length, F.lit(False))


def column_violations(tables: dict[str, DataFrame], rules: Sequence[ColumnRule]) -> DataFrame:
    """One row per rule, always present: table_name, column_name, rule, max_length, violations.

    Each table is scanned once, with one conditional count per rule.
    """
    parts = []
    for table_name, df in tables.items():
        mine = [r for r in rules if r.table_name == table_name]
        if not mine:
            continue
        counts = df.agg(*[F.count_if(r.breaks()).alias(f"r{i}") for i, r in enumerate(mine)])
        rows = F.array(
            *[
                F.struct(
                    F.lit(r.table_name).alias("table_name"),
                    F.lit(r.column_name).alias("column_name"),
                    F.lit(r.rule).alias("rule"),
                    F.lit(r.max_length).cast("int").alias("max_length"),
                    F.col(f"r{i}").alias("violations"),
                )
                for i, r in enumerate(mine)
            ]
        )
        parts.append(counts.select(F.inline(rows)))
    return reduce(DataFrame.unionByName, parts)


def monitor_feed_quality(incidents: DataFrame, days: int = 28, deviations: float = 3.0) -> DataFrame:
    """Per date and column, how many rows are missing or unusable, and an alarm when that is more than in the days before.

    The alarm compares the share of bad rows with that of the ``days`` calendar dates before, plus ``deviations`` standard
    deviations of a share in a sample of that day's size. It is null when those dates have no rows.
    """
    parsed = parse_incident_fields(incidents).where(F.col(PARSED["incident_ts"]).isNotNull())
    columns = [c for c in incidents.columns if c not in ("incident_id", "incident_ts")]
    bad = [F.count_if(F.col(PARSED.get(c, c)).isNull()).alias(c) for c in columns]
    daily = parsed.groupBy(F.col(PARSED["incident_ts"]).cast("date").alias("event_date")).agg(F.count(F.lit(1)).alias("row_count"), *bad)
    counts = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("bad_rows")) for c in columns])
    # One row per date and column: the windows are bounded by the calendar.
    before = Window.partitionBy("column_name").orderBy(F.unix_date("event_date")).rangeBetween(-days, -1)
    rows = daily.select("event_date", "row_count", F.inline(counts)).withColumns(
        {
            "baseline_rows": F.coalesce(F.sum("row_count").over(before), F.lit(0)),
            "baseline_bad_rows": F.coalesce(F.sum("bad_rows").over(before), F.lit(0)),
        }
    )
    usual = F.try_divide("baseline_bad_rows", "baseline_rows")
    limit = usual + deviations * F.sqrt(usual * (1 - usual) / F.col("row_count"))
    return rows.select(
        "event_date", "column_name", "row_count", "bad_rows", "baseline_rows", "baseline_bad_rows",
        (F.col("bad_rows") / F.col("row_count") > limit).alias("alarm"),
    )

"""One current row per incident, where a correction sent later replaces the earlier version.

Deliveries come in any number. The store keeps every distinct version of an incident with the place where it
first arrived, so a version sent again later changes nothing, also when a newer one lies between. The current
incidents follow from the versions alone, which makes them the same whether the feed came in one delivery or in several.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ambulytics.plans.star import prepare_incidents, valid_rows
from ambulytics.sources.schemas import INCIDENTS
from ambulytics.sources.sinks import write_parquet

CURRENT_COLUMNS = [
    "incident_id", "incident_ts", "hospital_id", "incident_type", "severity", "patient_count", "triage_minutes",
    "ambulance_eta_minutes", "response_duration_minutes", "cost_usd", "sla_breach_flag",
]
RAW_COLUMNS = [f.name for f in INCIDENTS.fields]


def read_delivery(spark: SparkSession, path: str, number: int = 0) -> DataFrame:
    """Incident rows of a Parquet file or folder with ``arrived``: the delivery, the file by name and the place in it."""
    rows = spark.read.schema(INCIDENTS).parquet(path)
    place = F.struct(F.lit(number).alias("delivery"), F.col("_metadata.file_name").alias("file"), F.col("_metadata.row_index").alias("row"))
    return rows.select("*", place.alias("arrived"))


def _content(columns: Sequence[str]) -> Column:
    """All raw columns of a row as one value that can be compared; nulls equal each other."""
    return F.struct(*columns)


def versions(delivery: DataFrame) -> DataFrame:
    """The distinct valid rows of a delivery, each with its first place of arrival."""
    raw = delivery.groupBy(*RAW_COLUMNS).agg(F.min("arrived").alias("arrived"))
    prepared = prepare_incidents(raw)
    return valid_rows(prepared).drop("metadata_norm")


def apply_delivery(spark: SparkSession, delivery: DataFrame, path: str, stored: bool = True) -> None:
    """Add the versions of a delivery that the store at ``path`` lacks; ``stored`` is false for the first one.

    One writer at a time. Applying a delivery again adds nothing.
    """
    new = versions(delivery)
    if stored:
        known = spark.read.parquet(path).select("incident_id", _content(RAW_COLUMNS).alias("known_content")).withColumnRenamed("incident_id", "known_id")
        same = (F.col("incident_id") == F.col("known_id")) & _content(RAW_COLUMNS).eqNullSafe(F.col("known_content"))
        new = new.join(known, same, "left_anti")
    write_parquet(new, path, mode="append" if stored else "errorifexists")


def current_incidents(stored: DataFrame) -> DataFrame:
    """The version of each incident that arrived last, taken whole, with the number of versions and the first one's cost."""
    row = stored.withColumns({"incident_ts": F.col("event_ts"), "sla_breach_flag": F.col("is_breach_sla")})
    latest = row.groupBy("incident_id").agg(
        F.max_by(F.struct(*CURRENT_COLUMNS[1:]), "arrived").alias("last"),
        F.count(F.lit(1)).alias("version_count"),
        F.min_by(F.struct("cost_usd"), "arrived").alias("first"),
    )
    return latest.select("incident_id", "last.*", "version_count", F.col("first.cost_usd").alias("first_cost_usd"))

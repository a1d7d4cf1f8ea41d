"""Readers for the raw feeds.

Every feed is read with its explicit schema, never an inferred one. Parquet
feeds live as ``<root>/<name>.parquet``; the CSV readers accept the headered
text files that upstream systems deliver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ambulytics.session import join_path
from ambulytics.sources import schemas


#: Session setting for the partitions that rows of a feed are dealt to after reading; by default they stay as they lie in the files.
PARTITIONS_SETTING = "spark.ambulytics.feedPartitions"


def read_feed(spark: SparkSession, root: str, name: str, partitions: int | None = None) -> DataFrame:
    """Read one Parquet feed, ``<root>/<name>.parquet``, with its declared schema.

    ``partitions`` deals the rows to so many tasks. This helps feeds that arrive as a single row group, which one task
    would otherwise parse alone; feeds of many row groups don't need it.
    """
    feed = spark.read.schema(schemas.FEEDS[name]).parquet(join_path(root, f"{name}.parquet"))
    partitions = partitions or int(spark.conf.get(PARTITIONS_SETTING, "0"))
    return feed.repartition(partitions) if partitions else feed


def _read_csv(spark: SparkSession, path: str, schema, **options) -> DataFrame:
    # Columns bind by header name check, not silently by position; only empty fields are null.
    return (
        spark.read.schema(schema)
        .option("header", True)
        .option("enforceSchema", False)
        .option("mode", "FAILFAST")
        .options(**options)
        .csv(path)
    )


def read_incidents_csv(spark: SparkSession, path: str) -> DataFrame:
    """Headered incident CSV whose quoted JSON field escapes inner quotes with a backslash."""
    return _read_csv(spark, path, schemas.INCIDENTS, escape="\\")


def read_hospitals_csv(spark: SparkSession, path: str) -> DataFrame:
    """Headered hospital CSV."""
    return _read_csv(spark, path, schemas.HOSPITALS)


def read_staff_csv(spark: SparkSession, path: str) -> DataFrame:
    """Headered staff roster CSV."""
    return _read_csv(spark, path, schemas.STAFF)


def read_json_event_lines(spark: SparkSession, path: str) -> DataFrame:
    """Incident events delivered as JSON lines: event_id, incident_id and the whole event as payload.

    Each line is one event object. ``event_id`` and ``incident_id`` are read
    from its top-level keys (null when absent or of another type); the line
    itself, as text, is the payload, so the landing step applies the same
    strict JSON rule as to any other payload.
    """
    from ambulytics.functions.jsonvalue import strict_json

    lines = spark.read.text(path).select(F.col("value").alias("payload"))
    event = strict_json("payload")
    return lines.select(
        F.try_variant_get(event, "$.event_id", "string").alias("event_id"),
        F.try_variant_get(event, "$.incident_id", "bigint").alias("incident_id"),
        "payload",
    )

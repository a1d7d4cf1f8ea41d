"""Keeping stored tables current: partial refresh, incremental append, exact median cutoffs.

* ``refresh_daily_metrics`` recomputes only the dates that new incidents
  touch and replaces those date partitions in place (dynamic partition
  overwrite); other dates' files are not rewritten.
* ``incremental_core_load`` appends only incidents newer than the newest
  stored one and reports the late arrivals it leaves out; stored keys never
  change and new rows are numbered above the stored maximum.
"""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ambulytics.functions.timestamps import local_time
from ambulytics.operators.keys import dense_sequence
from ambulytics.plans.core import core_fact
from ambulytics.plans.reports import daily_hospital_metrics
from ambulytics.session import shared_root
from ambulytics.sources.sinks import ensure_database, write_parquet


def exact_median(df: DataFrame, column: str) -> float | None:
    """Exact median of a numeric column (mean of the two middle values for an even count).

    Rows are numbered in value order by range partitioning, so no task holds
    more than its share of values; only the two middle values reach the driver.
    """
    values = df.select(column).where(F.col(column).isNotNull())
    numbered = dense_sequence(values, [column], "__pos")
    n = values.count()
    if n == 0:
        return None
    lo, hi = (n + 1) // 2, (n + 2) // 2
    middle = numbered.where(F.col("__pos").isin(lo, hi)).agg(F.avg(F.col(column).cast("double"))).first()[0]
    return float(middle)


def store_daily_metrics(core_rows: DataFrame, table: str) -> None:
    """Create the daily metrics table, ``database.name``, with one partition per event_date."""
    ensure_database(core_rows.sparkSession, table.split(".")[0])
    metrics = daily_hospital_metrics(core_rows)
    _by_date(metrics).write.format("parquet").partitionBy("event_date").saveAsTable(table)


def _by_date(metrics: DataFrame) -> DataFrame:
    parts = int(metrics.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return metrics.repartitionByRange(parts, "event_date", "hospital_id")


def refresh_daily_metrics(all_rows: DataFrame, new_rows: DataFrame, table: str) -> None:
    """Recompute the dates ``new_rows`` touch from ``all_rows`` and replace those partitions of the table.

    A touched date left without rows loses its partition, files included. Other dates' files stay as they are.
    """
    spark = all_rows.sparkSession
    shared_root(spark)
    touched = new_rows.select("event_date").distinct()
    recomputed = daily_hospital_metrics(all_rows.join(touched, "event_date", "left_semi")).checkpoint(eager=True)
    mode = "spark.sql.sources.partitionOverwriteMode"
    before = spark.conf.get(mode)
    spark.conf.set(mode, "dynamic")
    try:
        _by_date(recomputed).select(*spark.table(table).columns).write.mode("overwrite").insertInto(table)
    finally:
        spark.conf.set(mode, before)
    # One row per touched date that has no incidents any more.
    for row in touched.join(recomputed.select("event_date").distinct(), "event_date", "left_anti").collect():
        spark.sql(f"ALTER TABLE {table} DROP IF EXISTS PARTITION (event_date = DATE'{row['event_date']}')")


def incremental_core_load(
    spark: SparkSession,
    stored_valid: DataFrame,
    arriving_valid: DataFrame,
    path: str,
    loaded_at: datetime.datetime | None = None,
) -> DataFrame:
    """Load 1 writes the core fact of ``stored_valid``; load 2 appends the arrivals newer than it.

    Returns one row per arriving row: incident_id, incident_ts, loaded.
    """
    write_parquet(core_fact(stored_valid, loaded_at), path, mode="overwrite")
    stored = spark.read.parquet(path)
    bounds = stored.agg(F.max("incident_ts").alias("latest"), F.max("response_key").alias("top")).first()
    latest, top = bounds["latest"], bounds["top"] or 0
    arrivals = arriving_valid.withColumn(
        "loaded",
        F.lit(False) if latest is None else F.coalesce(F.col("event_ts") > local_time(latest), F.lit(False)),
    )
    if latest is None:
        arrivals = arrivals.withColumn("loaded", F.lit(True))
    appended = core_fact(arrivals.where("loaded").drop("loaded"), loaded_at).withColumn(
        "response_key", F.col("response_key") + F.lit(top)
    )
    write_parquet(appended, path, mode="append")
    return arrivals.select("incident_id", F.col("event_ts").alias("incident_ts"), "loaded")

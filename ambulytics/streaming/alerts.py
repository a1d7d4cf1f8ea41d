"""Real-time SLA breach alerts.

An alert is raised for a hospital when, within a sliding event-time window
(one hour, moving every 15 minutes, by default), at least ``min_breaches``
responses took longer than the SLA. It is raised in the very batch that completes the number, not when
the window closes, and once: a table keeps the alerts already raised, each with the window's figures at that
time. An event that is delivered again, with the same values in every
column, counts once; the watermark bounds how long events and windows are remembered for that.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ambulytics.functions.measures import count_true, rate_half_up
from ambulytics.functions.timestamps import as_wall_clock, is_breach
from ambulytics.sources.sinks import append_missing
from ambulytics.streaming.kpis import with_event_time


def breach_alerts(
    events: DataFrame,
    sla_minutes: int = 40,
    min_breaches: int = 3,
    width: str = "1 hour",
    slide: str = "15 minutes",
    delay: str = "10 minutes",
) -> DataFrame:
    """Windows in which a hospital had at least ``min_breaches`` SLA breaches."""
    timed = with_event_time(events).withWatermark("event_time", delay).dropDuplicates()
    breach = is_breach("response_duration_minutes", sla_minutes)
    windows = timed.groupBy(F.window("event_time", width, slide), "hospital_id").agg(
        F.count(F.lit(1)).alias("incident_count"),
        count_true(breach).alias("breach_count"),
        F.max("response_duration_minutes").alias("worst_response_minutes"),
    )
    return windows.where(F.col("breach_count") >= min_breaches).select(
        as_wall_clock(F.col("window.start")).alias("window_start"),
        as_wall_clock(F.col("window.end")).alias("window_end"),
        "hospital_id",
        "incident_count",
        "breach_count",
        rate_half_up("breach_count", "incident_count").alias("breach_rate"),
        "worst_response_minutes",
    )


def raise_alerts(
    alerts: DataFrame, table: str, checkpoint: str, trigger: str | None = "10 seconds", available_now: bool = False
) -> StreamingQuery:
    """Store each alert of :func:`breach_alerts` as soon as its window reaches the threshold, once per window and hospital."""

    def store(batch: DataFrame, _: int) -> None:
        dated = batch.withColumn("window_date", F.col("window_start").cast("date"))
        append_missing(dated, table, ["window_start", "hospital_id"], "window_date")

    writer = alerts.writeStream.outputMode("update").foreachBatch(store).option("checkpointLocation", checkpoint)
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=trigger)).start()

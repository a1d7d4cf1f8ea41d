"""Event-time KPIs on Structured Streaming.

Events arrive as files in a folder. Their text time is parsed under the feed
layout into a zone-less wall clock; a row whose time does not parse joins no
window. Windows are tumbling and aligned to the hour. A watermark of the
latest event time minus the allowed delay bounds the state: a window is
appended once its end is at or before the watermark, exactly once, and rows
arriving for an already closed window are dropped. The checkpoint records the
files seen, the watermark and the open windows, so a restarted query resumes
where it stopped.

Spark's watermark needs a zone-aware timestamp; the wall clock is mapped to
the instant with the same UTC reading and back, so the session time zone never
shifts a window.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ambulytics.functions.timestamps import as_instant, as_wall_clock, parse_feed_timestamp
from ambulytics.session import join_path
from ambulytics.sources.schemas import STREAM_EVENTS

KPI_COLUMNS = [
    "window_start",
    "window_end",
    "hospital_id",
    "incident_type",
    "incident_count",
    "avg_response_duration_min",
    "avg_triage_minutes",
    "total_cost_usd",
]


def read_event_stream(spark: SparkSession, folder: str, fmt: str = "parquet", file_glob: str | None = None) -> DataFrame:
    """Watch a folder of event files (Parquet or headered CSV) with the fixed event schema."""
    reader = spark.readStream.schema(STREAM_EVENTS)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if fmt == "csv":
        return reader.option("header", True).csv(folder)
    return reader.format(fmt).load(folder)


def read_recorded_events(spark: SparkSession, root: str) -> DataFrame:
    """The feed ``<root>/stream_events.parquet`` as a stream, whether it is a single file or a folder of files."""
    # A stream takes a folder or a pattern, but no plain file; this pattern matches either by its exact name.
    return read_event_stream(spark, join_path(root, "{stream_events.parquet}"))


def with_event_time(events: DataFrame) -> DataFrame:
    """Add ``event_time``, the instant of the parsed wall-clock time; drop rows whose time does not parse."""
    return events.withColumn("event_time", as_instant(parse_feed_timestamp("incident_ts"))).where(
        F.col("event_time").isNotNull()
    )


def windowed_kpis(events: DataFrame, width: str = "15 minutes", delay: str = "10 minutes") -> DataFrame:
    """Per tumbling window, hospital and type: counts, mean response and triage, total cost."""
    timed = with_event_time(events).withWatermark("event_time", delay)
    agg = timed.groupBy(F.window("event_time", width), "hospital_id", "incident_type").agg(
        F.count("incident_id").alias("incident_count"),
        F.avg("response_duration_minutes").alias("avg_response_duration_min"),
        F.avg("triage_minutes").alias("avg_triage_minutes"),
        F.sum("cost_usd").alias("total_cost_usd"),
    )
    return agg.select(
        as_wall_clock(F.col("window.start")).alias("window_start"),
        as_wall_clock(F.col("window.end")).alias("window_end"),
        *KPI_COLUMNS[2:],
    )


def write_stream(
    df: DataFrame,
    path: str,
    checkpoint: str,
    trigger: str | None = "30 seconds",
    available_now: bool = False,
    query_name: str | None = None,
) -> StreamingQuery:
    """Append finished windows to a Parquet folder, recording progress in ``checkpoint``.

    Returns the running query; the caller decides whether to wait on it.
    """
    writer = (
        df.writeStream.format("parquet")
        .outputMode("append")
        .option("path", path)
        .option("checkpointLocation", checkpoint)
    )
    if query_name:
        writer = writer.queryName(query_name)
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif trigger:
        writer = writer.trigger(processingTime=trigger)
    return writer.start()


def run_available(df: DataFrame, path: str, checkpoint: str) -> None:
    """Process every file present now, emit what has closed, and stop."""
    write_stream(df, path, checkpoint, available_now=True).awaitTermination()

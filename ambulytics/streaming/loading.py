"""Loading arriving incidents into a stored table, each exactly once.

Events are delivered again at any later time, so no watermark can bound what must be remembered.
The stored table is the memory instead: every micro-batch adds only the incidents that the table lacks,
and reads just the dates that the batch touches, since copies of an event carry the same time. A batch that
Spark repeats after a failure therefore adds nothing twice, whatever part of it was already written, and the
stored rows do not depend on the order of arrival, on how events are split into batches, or on restarts.

An event without a usable time or without a type is set aside, one row for each rule it breaks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ambulytics.functions.timestamps import is_breach, parse_feed_timestamp
from ambulytics.sources.sinks import append_missing

LOADED_COLUMNS = [
    "incident_id", "incident_ts", "event_date", "hospital_id", "incident_type", "severity", "patient_count",
    "response_duration_minutes", "triage_minutes", "cost_usd", "sla_breach_flag",
]


def usable_events(events: DataFrame, sla_minutes: int = 40) -> DataFrame:
    """Events with a usable time and a type, typed as they are stored."""
    typed = events.withColumn("incident_ts", parse_feed_timestamp("incident_ts"))
    return typed.where(F.col("incident_ts").isNotNull() & F.col("incident_type").isNotNull()).select(
        *[
            {
                "event_date": F.col("incident_ts").cast("date").alias("event_date"),
                "sla_breach_flag": is_breach("response_duration_minutes", sla_minutes).alias("sla_breach_flag"),
            }.get(c, F.col(c))
            for c in LOADED_COLUMNS
        ]
    )


def unusable_events(events: DataFrame) -> DataFrame:
    """One row per event and rule it breaks: the event as it arrived, and the rule, named by its column."""
    rules = F.array(
        F.when(parse_feed_timestamp("incident_ts").isNull(), "incident_ts"), F.when(F.col("incident_type").isNull(), "incident_type")
    )
    return events.select("*", F.explode(F.array_compact(rules)).alias("broken_rule"))


def load_incident_stream(
    events: DataFrame, table: str, rejected_table: str, checkpoint: str, trigger: str | None = "30 seconds", available_now: bool = False,
) -> StreamingQuery:
    """Load a stream of incident events into ``table``, and what can't be loaded into ``rejected_table``.

    Returns the running query; the caller decides whether to wait on it. A session that has read a table before
    refreshes it to see later batches.
    """

    def store(batch: DataFrame, _: int) -> None:
        append_missing(usable_events(batch), table, ["incident_id"], "event_date")
        append_missing(unusable_events(batch), rejected_table, ["incident_id", "broken_rule"], "broken_rule")

    writer = events.writeStream.foreachBatch(store).option("checkpointLocation", checkpoint)
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=trigger)).start()

"""Timelines of incidents from their landed JSON events."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ambulytics.functions.jsonvalue import strict_json
from ambulytics.functions.timestamps import epoch_seconds
from ambulytics.operators.keys import sequence_within

EVENT_TIME_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}$"
EVENT_TIME_FORMAT = "yyyy-MM-dd'T'HH:mm:ss"


def usable_events(events: DataFrame) -> DataFrame:
    """Events of an incident whose payload has a text ``type`` and a full ISO time ``at``: event_id, incident_id, event_type, event_at.

    Keys and kinds are strict: a number as type, or a key ``Type``, does not count. Copies of an event count once.
    """

    def text(key: str) -> Column:
        node = F.try_variant_get("value", f"$.{key}", "variant")
        return F.when(F.schema_of_variant(node) == "STRING", F.try_variant_get(node, "$", "string"))

    at = F.col("at")
    real = at.rlike(EVENT_TIME_PATTERN) & F.try_to_timestamp(at, F.lit(EVENT_TIME_FORMAT)).isNotNull()
    parsed = (
        events.where(F.col("incident_id").isNotNull())
        .select("event_id", "incident_id", strict_json("payload").alias("value"))
        .select("event_id", "incident_id", text("type").alias("event_type"), text("at").alias("at"))
        .withColumn("event_at", F.when(real, F.to_timestamp_ntz(at, F.lit(EVENT_TIME_FORMAT))))
    )
    return parsed.where(F.col("event_type").isNotNull() & F.col("event_at").isNotNull()).drop("at").dropDuplicates(["event_id"])


def incident_event_timeline(events: DataFrame) -> DataFrame:
    """The usable events of each incident in order, with the event before and the seconds since then.

    Steps are numbered over range partitions and matched with the step before by number, so the events of an
    incident never have to fit one task.
    """
    steps = sequence_within(usable_events(events), ["incident_id"], ["event_at", "event_id"], "step_number")
    before = steps.select(
        "incident_id", (F.col("step_number") + 1).alias("step_number"), F.col("event_type").alias("previous_type"), F.col("event_at").alias("previous_at")
    )
    return steps.join(before, ["incident_id", "step_number"], "left").select(
        "event_id",
        "incident_id",
        "event_type",
        "event_at",
        F.col("step_number").cast("int").alias("step_number"),
        "previous_type",
        (epoch_seconds("event_at") - epoch_seconds("previous_at")).alias("seconds_since_previous"),
    )

"""Capacity planning: how many responses run at once, and who is on the roster when incidents come in."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ambulytics.functions.timestamps import SHIFTS, parse_feed_timestamp, shift_key


def peak_response_load(valid: DataFrame) -> DataFrame:
    """Per hospital and date, the most incidents under way at the start of any response, and when that was first so.

    ``valid`` are prepared valid incidents. An incident is under way from response start, included, to response end,
    excluded, and counts once however often it was sent: each of its rows adds only the time that its earlier rows
    don't cover. Every piece of time adds one at its start and takes one away at its end, and a running sum over
    a day's changes gives the load. Incidents still open from earlier dates enter as that day's opening
    balance, so no task needs more than one day of a hospital, which has at most 86,400 distinct seconds.
    """
    spans = valid.where(F.col("hospital_id").isNotNull()).select(
        "hospital_id",
        "incident_id",
        parse_feed_timestamp("response_start_ts").alias("start"),
        parse_feed_timestamp("response_end_ts").alias("end"),
    )
    spans = spans.where(F.col("end") > F.col("start")).distinct()
    earlier = Window.partitionBy("hospital_id", "incident_id").orderBy("start", "end").rowsBetween(Window.unboundedPreceding, -1)
    covered = F.max("end").over(earlier)
    # greatest and least skip nulls: the first row of an incident is covered by nothing.
    pieces = spans.withColumn("begin", F.greatest("start", covered))
    adds = F.when(F.col("begin") < F.col("end"), 1).otherwise(0)
    changes = pieces.select(
        "hospital_id",
        F.inline(
            F.array(
                F.struct(F.col("start").alias("at"), F.lit(0).alias("change"), F.lit(True).alias("is_start")),
                F.struct(F.col("begin").alias("at"), adds.alias("change"), F.lit(False).alias("is_start")),
                F.struct(F.col("end").alias("at"), (-adds).alias("change"), F.lit(False).alias("is_start")),
            )
        ),
    )
    # Summed by second before they meet by day, so a busy day takes no more memory than its seconds do.
    seconds = changes.groupBy("hospital_id", F.col("at").cast("date").alias("load_date"), "at").agg(
        F.sum("change").alias("change"), F.max("is_start").alias("is_start")
    )
    so_far = Window.partitionBy("hospital_id", "load_date").orderBy("at").rowsBetween(Window.unboundedPreceding, 0)
    running = seconds.withColumn("within_day", F.sum("change").over(so_far))
    # What is carried over from earlier dates is the same all day, so it doesn't decide which moment is the peak.
    days = running.groupBy("hospital_id", "load_date").agg(
        F.sum("change").alias("day_change"),
        F.min(F.when(F.col("is_start"), F.struct((-F.col("within_day")).alias("least"), "at"))).alias("peak"),
    )
    # One row per hospital and date, so this window is bounded by the calendar.
    before = Window.partitionBy("hospital_id").orderBy("load_date").rowsBetween(Window.unboundedPreceding, -1)
    carried = F.coalesce(F.sum("day_change").over(before), F.lit(0))
    return (
        days.withColumn("carried", carried)
        .where(F.col("peak").isNotNull())
        .select("hospital_id", "load_date", (F.col("carried") - F.col("peak.least")).alias("peak_responses"), F.col("peak.at").alias("peak_ts"))
    )


def staff_coverage_by_shift(valid: DataFrame, hospitals: DataFrame, staff: DataFrame) -> DataFrame:
    """Active staff and incidents per hospital and shift, three rows per hospital; incidents per head is null without staff.

    Both sides are counted before they meet the hospitals, so neither changes the other and a busy hospital is one row.
    """
    incidents = valid.groupBy("hospital_id", shift_key("event_ts").alias("shift_key")).agg(F.count(F.lit(1)).alias("incidents"))
    names = F.lower(F.trim("shift"))
    key = F.coalesce(*[F.when(names == name.lower(), k) for k, name, _, _ in SHIFTS])
    active = staff.where((F.col("active_flag") == 1) & key.isNotNull())
    roster = active.groupBy("hospital_id", key.alias("shift_key")).agg(F.count(F.lit(1)).alias("heads"))
    shifts = F.array(*[F.struct(F.lit(k).alias("shift_key"), F.lit(name).alias("shift_name")) for k, name, _, _ in SHIFTS])
    rows = hospitals.select("hospital_id", "hospital_name", F.inline(shifts))
    return (
        rows.join(roster, ["hospital_id", "shift_key"], "left")
        .join(incidents, ["hospital_id", "shift_key"], "left")
        .select(
            "hospital_id",
            "hospital_name",
            "shift_name",
            F.coalesce("heads", F.lit(0)).cast("long").alias("active_staff"),
            F.coalesce("incidents", F.lit(0)).cast("long").alias("incident_count"),
            F.try_divide(F.coalesce("incidents", F.lit(0)).cast("double"), F.col("heads")).alias("incidents_per_staff"),
        )
    )

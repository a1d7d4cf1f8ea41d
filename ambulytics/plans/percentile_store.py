"""Percentiles of response times for any range of dates, from stored daily summaries.

A summary is a quantile sketch per date and incident type. Sketches merge, and a merged one is as accurate
as one over all rows, so a range of any length is answered from a few kilobytes a day without reading the fact.
"""

from __future__ import annotations

import datetime
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Size parameter of the sketches: ranks are within 0.3 % with a probability of 99 %, far inside the 1 % that is promised.
SKETCH_SIZE = 1600


def daily_response_sketches(core_fact: DataFrame, size: int = SKETCH_SIZE) -> DataFrame:
    """One sketch of the response minutes per event_date and incident_type, with the number of incidents."""
    minutes = F.col("response_duration_minutes").cast("long")
    return core_fact.groupBy("event_date", "incident_type").agg(
        F.count(F.lit(1)).alias("incident_count"), F.kll_sketch_agg_bigint(minutes, size).alias("response_sketch")
    )


def calendar_months(sketches: DataFrame) -> DataFrame:
    """First and last day of every month with rows."""
    return sketches.select(F.trunc("event_date", "month").alias("first_date"), F.last_day("event_date").alias("last_date")).distinct()


def date_ranges(spark: SparkSession, ranges: Sequence[tuple[datetime.date, datetime.date]]) -> DataFrame:
    """Ranges of dates, both ends included, as a table; a repeated range counts once."""
    return spark.createDataFrame(list(ranges), "first_date date, last_date date").distinct()


def range_response_percentiles(sketches: DataFrame, ranges: DataFrame, size: int = SKETCH_SIZE) -> DataFrame:
    """Median and 90th percentile per range and type, each a duration that occurs; ranges may overlap.

    Each range is spread over its dates first, so the summaries are found by date.
    """
    days = ranges.where("first_date <= last_date").select(
        "first_date", "last_date", F.explode(F.sequence("first_date", "last_date")).alias("event_date")
    )
    merged = sketches.join(days, "event_date").groupBy("first_date", "last_date", "incident_type").agg(
        F.sum("incident_count").alias("incident_count"), F.kll_merge_agg_bigint("response_sketch", size).alias("sketch")
    )
    return merged.select(
        "first_date",
        "last_date",
        "incident_type",
        "incident_count",
        F.kll_sketch_get_quantile_bigint("sketch", F.lit(0.5)).cast("int").alias("p50_response_min"),
        F.kll_sketch_get_quantile_bigint("sketch", F.lit(0.9)).cast("int").alias("p90_response_min"),
    )

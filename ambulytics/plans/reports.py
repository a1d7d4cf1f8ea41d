"""Analytical reports over the star rows, the star fact and the core fact.

Reports by hospital take totals per hospital id (see ``star.totals_by_hospital``)
and sum them by name before they rank or window, so joins and windows see one
row per group (hospital-day, hospital-type), never the raw fact. Grouping by
hospital *name* merges namesake hospitals, so a name shown on a report is one row;
the KPI job groups by hospital key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ambulytics.functions.jsonvalue import json_scalar_text, json_text
from ambulytics.functions.measures import count_true, delta_from_previous, exact_sum, merged_mean, merged_sum, rate_half_up
from ambulytics.functions.timestamps import as_wall_clock, date_of_key, epoch_seconds
from ambulytics.operators.keys import dense_rank_within
from ambulytics.operators.ranking import top_k_dense
from ambulytics.session import shared_root


def top_triage_delays(totals: DataFrame, k: int = 3) -> DataFrame:
    """Per hospital name, the incident types with the slowest mean triage, dense ranks 1..k, from totals by type."""
    per_type = totals.groupBy("hospital_name", "incident_type").agg(
        merged_mean("triage_sum", "triage_count").alias("avg_triage_minutes"),
        F.sum("incidents").alias("incident_count"),
    )
    ranked = top_k_dense(
        per_type, ["hospital_name"], [F.col("avg_triage_minutes").desc_nulls_last()], k, "triage_rank"
    )
    return ranked.select(
        "hospital_name", "incident_type", "avg_triage_minutes", "incident_count", "triage_rank"
    ).orderBy("hospital_name", "triage_rank")


def rolling_sla_breaches(totals: DataFrame, rows: int = 7) -> DataFrame:
    """Daily breach counts per hospital name with the mean over this and the previous rows-1 observed days.

    ``totals`` are by date.
    """
    daily = totals.groupBy("full_date", "hospital_name").agg(
        F.sum("breaches").alias("daily_breach_count")
    )
    w = Window.partitionBy("hospital_name").orderBy("full_date").rowsBetween(-(rows - 1), 0)
    return daily.withColumn(
        "rolling_7d_avg_breach", F.avg("daily_breach_count").over(w)
    ).orderBy("full_date", "hospital_name")


def response_percentiles(rows: DataFrame) -> DataFrame:
    """Exact interpolated median and 90th percentile, and the mean, of response minutes per type.

    ``rows`` are fact rows with their type text (incident_type,
    response_duration_minutes); unknown hospitals count. The exact percentile
    keeps a count per distinct duration, so its state is bounded by the
    number of distinct whole minutes, not by rows.
    """
    agg = rows.groupBy("incident_type").agg(
        F.percentile("response_duration_minutes", [0.5, 0.9]).alias("p"),
        F.avg("response_duration_minutes").alias("avg_response_min"),
    )
    return agg.select(
        "incident_type",
        F.col("p")[0].alias("p50_response_min"),
        F.col("p")[1].alias("p90_response_min"),
        "avg_response_min",
    ).orderBy(F.col("p90_response_min").desc_nulls_last(), "incident_type")


def approx_response_percentiles(rows: DataFrame, rank_error: float = 0.01) -> DataFrame:
    """Approximate median and 90th percentile per type, each an observed duration within rank_error.

    ``percentile_approx`` keeps a fixed-size sketch per group whatever the
    row count; its accuracy parameter is set ten times tighter than the
    stated bound.
    """
    accuracy = int(round(10 / rank_error))
    agg = rows.groupBy("incident_type").agg(
        F.count(F.lit(1)).alias("incident_count"),
        F.percentile_approx("response_duration_minutes", [0.5, 0.9], accuracy).alias("p"),
    )
    return agg.select(
        "incident_type",
        "incident_count",
        F.col("p")[0].cast("int").alias("p50_response_min"),
        F.col("p")[1].cast("int").alias("p90_response_min"),
    )


def daily_incident_delta(totals: DataFrame) -> DataFrame:
    """Daily count per hospital name, the count on its previous observed date, and the change, from totals by date."""
    daily = totals.groupBy("hospital_name", "full_date").agg(F.sum("incidents").alias("incident_count"))
    w = Window.partitionBy("hospital_name").orderBy("full_date")
    return (
        daily.withColumn("prev_day_incident_count", F.lag("incident_count").over(w))
        .withColumn(
            "delta_vs_prev_day", delta_from_previous("incident_count", "prev_day_incident_count")
        )
        .select("full_date", "hospital_name", "incident_count", "prev_day_incident_count", "delta_vs_prev_day")
        .orderBy("hospital_name", "full_date")
    )


def daily_hospital_kpis(fact: DataFrame, hospitals_dim: DataFrame) -> DataFrame:
    """Daily KPIs per hospital key, with breach rate and the cost rank within the hospital's city.

    Aggregates first and joins the hospital names to the much smaller daily
    rows afterwards. The city rank spans all dates of a city; it is computed
    on the distinct (city, total) pairs with per-city offsets, so a city with
    many hospitals is never ranked in a single task.
    """
    daily = (
        fact.groupBy("date_key", "hospital_key")
        .agg(
            F.count("incident_id").alias("incident_count"),
            F.avg("response_duration_minutes").alias("avg_response_duration_min"),
            F.avg("triage_minutes").alias("avg_triage_minutes"),
            count_true("is_breach_sla").alias("sla_breach_count"),
            exact_sum("cost_usd").alias("total_cost_usd"),
        )
        .withColumn("event_date", date_of_key("date_key"))
        .join(hospitals_dim.select("hospital_key", "hospital_name", "city"), "hospital_key", "left")
        .withColumn("sla_breach_rate", rate_half_up("sla_breach_count", "incident_count"))
    )
    # The ranking reads the few daily rows more than once; the fact is aggregated only here.
    shared_root(fact.sparkSession)
    daily = daily.checkpoint(eager=True)
    ranked = dense_rank_within(
        daily, ["city"], F.col("total_cost_usd").desc_nulls_last(), "total_cost_usd", "cost_rank_in_city"
    )
    return ranked.select(
        "hospital_key",
        "event_date",
        "incident_count",
        "avg_response_duration_min",
        "avg_triage_minutes",
        "sla_breach_count",
        "total_cost_usd",
        "hospital_name",
        "city",
        "sla_breach_rate",
        "cost_rank_in_city",
    )


def breaches_by_shift_type(totals: DataFrame, shifts: DataFrame) -> DataFrame:
    """Breach counts and rates by hospital name, shift and incident type, from totals by shift and type."""
    rows = totals.join(F.broadcast(shifts.select("shift_key", "shift_name")), "shift_key")
    return rows.groupBy("hospital_name", "shift_name", "incident_type").agg(
        F.sum("incidents").alias("incident_count"),
        F.sum("breaches").alias("sla_breach_count"),
    ).withColumn("sla_breach_rate", rate_half_up("sla_breach_count", "incident_count"))


def cost_by_hospital_type(totals: DataFrame) -> DataFrame:
    """Total cost and incident count by hospital name and incident type, costliest first, from totals by type."""
    return (
        totals.groupBy("hospital_name", "incident_type")
        .agg(merged_sum(totals, "cost").alias("total_cost"), F.sum("incidents").alias("incidents"))
        .orderBy(F.col("total_cost").desc_nulls_last(), "hospital_name", "incident_type")
    )


def triage_response_correlation(star: DataFrame) -> DataFrame:
    """Pearson correlation of triage and response minutes per type; null when undefined."""
    pairs = star.where(F.col("triage_minutes").isNotNull())
    x = F.col("triage_minutes").cast("double")
    y = F.col("response_duration_minutes").cast("double")
    agg = pairs.groupBy("incident_type").agg(
        F.count(F.lit(1)).alias("pairs"),
        F.covar_pop(x, y).alias("cov"),
        F.var_pop(x).alias("vx"),
        F.var_pop(y).alias("vy"),
    )
    denominator = F.sqrt("vx") * F.sqrt("vy")
    corr = F.when(F.col("pairs") >= 2, F.try_divide(F.col("cov"), denominator))
    # Rounding noise can push |r| a hair past 1.
    corr = F.when(corr.isNotNull(), F.greatest(F.lit(-1.0), F.least(F.lit(1.0), corr)))
    return agg.select("incident_type", "pairs", corr.alias("correlation"))


def daily_hospital_metrics(core_fact: DataFrame) -> DataFrame:
    """Daily count, mean response, mean triage and breach count per raw hospital id."""
    return core_fact.groupBy("event_date", "hospital_id").agg(
        F.count(F.lit(1)).alias("incident_count"),
        F.avg("response_duration_minutes").alias("avg_response_duration"),
        F.avg("triage_minutes").alias("avg_triage_minutes"),
        count_true("sla_breach_flag").alias("sla_breach_count"),
    )


def incidents_by_source(core_fact: DataFrame, source: str = "911") -> DataFrame:
    """Core fact rows whose metadata's top-level ``source`` equals ``source``, with the caller language."""
    meta = F.try_parse_json("metadata")
    channel = json_scalar_text(meta, "$.source")
    return core_fact.select(
        "incident_id",
        channel.alias("source_channel"),
        json_text(meta, "$.language").alias("language_code"),
    ).where(F.col("source_channel") == F.lit(source))


LEVELS = ("city", "state", "region", "total")


def regional_response_rollup(totals: DataFrame, hospitals: DataFrame, groups: DataFrame) -> DataFrame:
    """Incidents, breaches, response time and cost by incident group for each city, state, region and for all hospitals.

    ``totals`` are by type. The four levels come out of one aggregation; its grouping id tells a city without a name from
    a row for all cities.
    """
    places = hospitals.select("hospital_id", "region", "state", "city")
    rows = totals.join(places, "hospital_id").join(groups, "incident_type", "left")
    group = F.col("incident_group_name")
    region, state, city = F.col("region"), F.col("state"), F.col("city")
    sets = [[region, state, city, group], [region, state, group], [region, group], [group]]
    # Bits of the grouping id, from region to group, are set where a column is summed over.
    level = F.create_map(*[F.lit(x) for pair in zip((0b0000, 0b0010, 0b0110, 0b1110), LEVELS, strict=True) for x in pair])
    return rows.groupingSets(sets, region, state, city, group).agg(
        level[F.grouping_id().cast("int")].alias("level"),
        F.sum("incidents").alias("incident_count"),
        F.sum("breaches").alias("sla_breach_count"),
        merged_mean("response_sum", "response_count").alias("avg_response_minutes"),
        merged_sum(totals, "cost").alias("total_cost_usd"),
    ).select(
        "level", "region", "state", "city", "incident_group_name", "incident_count", "sla_breach_count", "avg_response_minutes", "total_cost_usd"
    )


def case_mix_breach_ratio(totals: DataFrame, hospitals_dim: DataFrame) -> DataFrame:
    """Breaches of each hospital against those expected if its types and shifts breached as often as they do everywhere.

    ``totals`` are by type and shift, so the incidents are summed once; the rate of each type and shift is taken over all hospitals.
    """
    mix = ["incident_type", "shift_key"]
    overall = totals.groupBy(*mix).agg((F.sum("breaches") / F.sum("incidents")).alias("rate"))
    expected = totals.join(overall, mix).groupBy("hospital_id").agg(
        F.sum("incidents").alias("incident_count"),
        F.sum("breaches").alias("sla_breach_count"),
        F.sum(F.col("incidents") * F.col("rate")).alias("expected_breaches"),
    )
    return hospitals_dim.select("hospital_key", "hospital_id", "hospital_name").join(expected, "hospital_id").select(
        "hospital_key", "hospital_id", "hospital_name", "incident_count", "sla_breach_count", "expected_breaches",
        F.try_divide("sla_breach_count", "expected_breaches").alias("breach_ratio"),
    )


def breach_alert_history(core_fact: DataFrame, min_breaches: int = 3) -> DataFrame:
    """Every hour, starting at full quarters, in which a hospital had at least ``min_breaches`` late responses.

    An incident counts once per hour and hospital, however often it was sent, and is late when any of its rows there
    is. Hours in which too few rows are late, copies included, are left out before incidents are told apart.
    """
    quarter = 900
    second = epoch_seconds("incident_ts")
    first = second - F.pmod(second, F.lit(quarter)) - 3 * quarter
    starts = F.explode(F.sequence(first, first + 3 * quarter, F.lit(quarter).cast("long")))
    late = F.coalesce("sla_breach_flag", F.lit(False))
    rows = core_fact.where(F.col("hospital_id").isNotNull() & F.col("incident_ts").isNotNull())
    rows = rows.select("hospital_id", "incident_id", late.alias("late"), "response_duration_minutes", starts.alias("start"))
    hour = ["hospital_id", "start"]
    busy = rows.where("late").groupBy(*hour).agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= min_breaches).select(*hour)
    incidents = rows.join(busy, hour, "left_semi").groupBy(*hour, "incident_id").agg(
        F.max("late").alias("late"), F.max("response_duration_minutes").alias("worst")
    )
    alerts = incidents.groupBy(*hour).agg(
        F.count(F.lit(1)).alias("incident_count"), F.count_if("late").alias("breach_count"), F.max("worst").alias("worst_response_minutes")
    )
    return alerts.where(F.col("breach_count") >= min_breaches).select(
        as_wall_clock(F.timestamp_seconds("start")).alias("window_start"),
        as_wall_clock(F.timestamp_seconds(F.col("start") + 4 * quarter)).alias("window_end"),
        "hospital_id",
        "incident_count",
        "breach_count",
        rate_half_up("breach_count", "incident_count").alias("breach_rate"),
        "worst_response_minutes",
    )

"""Data behind the incident dashboard: filter, options, headline figures and panels.

Panels of single incidents take the incident detail rows, those of figures the
totals per hospital (``star.totals_by_hospital``) with the keys they show or are
filtered by; both are already filtered where the panel follows the filter.
Nothing is collected to the driver, so the same code serves a notebook or a
scheduled export.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ambulytics.functions.measures import merged_mean, merged_sum, round_half_even


def filter_detail(detail: DataFrame, hospital_names: Sequence[str] = (), incident_types: Sequence[str] = ()) -> DataFrame:
    """Detail rows or totals whose hospital name and type are among the chosen ones; an empty choice means no condition."""
    out = detail
    if hospital_names:
        out = out.where(F.col("hospital_name").isin(list(hospital_names)))
    if incident_types:
        out = out.where(F.col("incident_type").isin(list(incident_types)))
    return out


def filter_options(detail: DataFrame) -> DataFrame:
    """Distinct non-null hospital names and incident types: field, value, sorted."""
    fields = [F.struct(F.lit(c).alias("field"), F.col(c).alias("value")) for c in ("hospital_name", "incident_type")]
    return detail.select(F.inline(F.array(*fields))).where(F.col("value").isNotNull()).distinct().orderBy("field", "value")


def headline_kpis(totals: DataFrame) -> DataFrame:
    """One row: incident count, mean response and triage minutes, breach percentage (2 places, half even)."""
    return totals.agg(
        F.coalesce(F.sum("incidents"), F.lit(0)).alias("total_incidents"),
        round_half_even(merged_mean("response_sum", "response_count")).alias("avg_response_min"),
        round_half_even(merged_mean("triage_sum", "triage_count")).alias("avg_triage_min"),
        round_half_even(merged_mean("breaches", "incidents") * 100).alias("sla_breach_pct"),
    )


def daily_trend(totals: DataFrame) -> DataFrame:
    """Per date: incidents, mean response and mean triage, oldest date first."""
    return (
        totals.groupBy("full_date")
        .agg(
            F.sum("incidents").alias("incident_count"),
            merged_mean("response_sum", "response_count").alias("avg_response"),
            merged_mean("triage_sum", "triage_count").alias("avg_triage"),
        )
        .orderBy("full_date")
    )


def cost_by_hospital(totals: DataFrame) -> DataFrame:
    """Total cost and incidents per hospital name, costliest first."""
    return (
        totals.groupBy("hospital_name")
        .agg(merged_sum(totals, "cost").alias("total_cost"), F.sum("incidents").alias("incidents"))
        .orderBy(F.col("total_cost").desc_nulls_last(), "hospital_name")
    )


def daily_summary(totals: DataFrame) -> DataFrame:
    """The stored summary behind the panels, from totals by date and type: one row per date, hospital name and type."""
    return totals.groupBy("full_date", "hospital_name", "incident_type").agg(
        F.sum("incidents").alias("incident_count"),
        F.sum("response_sum").alias("response_minutes"),
        F.sum("triage_count").alias("triage_count"),
        F.sum("triage_sum").alias("triage_minutes"),
        F.sum("breaches").alias("sla_breach_count"),
        merged_sum(totals, "cost").alias("total_cost_usd"),
    )


def summary_totals(summary: DataFrame) -> DataFrame:
    """Totals for :func:`filter_detail` and the panels of figures from the stored summary, in place of the fact.

    Every incident in it has a response time, so the incidents also count those.
    """
    return summary.select(
        "full_date",
        "hospital_name",
        "incident_type",
        F.col("incident_count").alias("incidents"),
        F.col("response_minutes").alias("response_sum"),
        F.col("incident_count").alias("response_count"),
        "triage_count",
        F.col("triage_minutes").alias("triage_sum"),
        F.col("sla_breach_count").alias("breaches"),
        F.col("total_cost_usd").alias("cost"),
    )


def triage_vs_response(filtered: DataFrame) -> DataFrame:
    """Scatter points: triage against response minutes for every filtered row."""
    return filtered.select(
        "triage_minutes", "response_duration_minutes", "incident_type", "cost_usd", "hospital_name", "severity"
    )


def detail_records(filtered: DataFrame) -> DataFrame:
    """Every filtered row, newest date first; no row limit.

    The later sort columns only break ties, so the range partitioning of the
    sort can split a busy date over several tasks.
    """
    return filtered.orderBy(
        F.col("full_date").desc(), "hospital_name", "incident_type", "cost_usd", "triage_minutes"
    )

"""Runnable jobs: each takes a SparkSession and the folder holding the raw feeds.

These are the entry points a scheduler or notebook calls. Each reads the
feeds it needs from ``source_dir`` (``<source_dir>/<feed>.parquet``), runs the
job over all of their rows, and returns the result as a DataFrame. Jobs that
write tables write them to a fresh folder under the cluster's shared
checkpoint folder and return what they read back.
"""

from __future__ import annotations

import datetime
import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ambulytics.functions.measures import count_true
from ambulytics.operators import governance, layout
from ambulytics.operators.keys import dense_sequence
from ambulytics.operators.quality import (
    ColumnRule,
    column_violations,
    duplicate_keys,
    incident_rule_violations,
    monitor_feed_quality,
    orphan_keys,
)
from ambulytics.plans import capacity, core, corrections, dashboard, forecast, maintenance, normalized, percentile_store, reports, warehouse
from ambulytics.plans.declared import load_declared_star
from ambulytics.plans.load import build_star_schema, load_counts, run_daily_kpis
from ambulytics.plans.quality_summary import load_quality_summary
from ambulytics.plans.star import FACT_ORDER, StarModel, dim_hospital
from ambulytics.plans.timeline import incident_event_timeline
from ambulytics.session import fresh_location, join_path, shared_root
from ambulytics.sources.feeds import read_feed
from ambulytics.sources.schemas import CORE_FACT_COLUMNS, FACT_COLUMNS
from ambulytics.sources.sinks import append_missing, append_to_table, publish, write_parquet
from ambulytics.streaming.alerts import breach_alerts, raise_alerts
from ambulytics.streaming.kpis import KPI_COLUMNS, read_recorded_events, run_available, windowed_kpis
from ambulytics.streaming.loading import LOADED_COLUMNS, load_incident_stream


def _star(spark: SparkSession, source_dir: str, checkpoint: bool = False) -> StarModel:
    """The star model of a feed folder; ``checkpoint`` when the job reads the incidents more than once."""
    return StarModel(
        read_feed(spark, source_dir, "incidents"), read_feed(spark, source_dir, "hospitals"), checkpoint=checkpoint
    )


def _write_and_publish(
    spark: SparkSession, df: DataFrame, database: str, name: str, path: str, mode: str = "overwrite"
) -> str:
    """Write ``df`` as Parquet at ``path`` and publish it as ``database.name`` with its schema."""
    write_parquet(df, path, mode=mode)
    return publish(spark, database, name, path, df.schema)


# --- validation and the star model -------------------------------------------------------


def validate_incident_feed_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every incidents row and load rule it breaks."""
    return incident_rule_violations(read_feed(spark, source_dir, "incidents"))


def dim_date_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Date dimension: one row per date with a valid incident."""
    return _star(spark, source_dir).dim_date


def dim_incident_type_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Incident type dimension: exact type texts keyed in code-point order, truncated median severity."""
    return _star(spark, source_dir).dim_incident_type


def dim_hospital_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Hospital dimension: every hospital row keyed in code-point order of its id."""
    return _star(spark, source_dir).dim_hospital


def fact_emergency_response_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """The numbered star fact over the valid incidents."""
    return _star(spark, source_dir, checkpoint=True).fact()


def build_star_schema_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Full refresh into a fresh curated folder; rejected rows are set aside, not fatal."""
    result = build_star_schema(
        spark,
        read_feed(spark, source_dir, "incidents"),
        read_feed(spark, source_dir, "hospitals"),
        read_feed(spark, source_dir, "staff"),
        fresh_location(spark, "curated"),
        strict=False,
    )
    return load_counts(spark, result)


def daily_hospital_kpis_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Refresh the star, then run the KPI batch job over the curated tables."""
    curated = fresh_location(spark, "curated")
    build_star_schema(
        spark,
        read_feed(spark, source_dir, "incidents"),
        read_feed(spark, source_dir, "hospitals"),
        read_feed(spark, source_dir, "staff"),
        curated,
        strict=False,
    )
    return run_daily_kpis(spark, curated, join_path(curated, "daily_kpis"))


# --- reports over the star ---------------------------------------------------------------


def top_triage_delays_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per hospital name, the types with the slowest mean triage (dense ranks 1-3)."""
    return reports.top_triage_delays(_star(spark, source_dir).totals("incident_type"))


def rolling_sla_breaches_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Daily breaches per hospital name with the mean over the current and six previous observed days."""
    return reports.rolling_sla_breaches(_star(spark, source_dir).totals("full_date"))


def response_percentiles_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Exact P50, P90 and mean response minutes per incident type."""
    return reports.response_percentiles(_star(spark, source_dir).valid)


def approx_response_percentiles_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sketch-based P50 and P90 response minutes per type, within 1% rank error."""
    return reports.approx_response_percentiles(_star(spark, source_dir).valid)


def daily_incident_delta_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Daily incidents per hospital name, the previous observed day's count and the change."""
    return reports.daily_incident_delta(_star(spark, source_dir).totals("full_date"))


def breaches_by_shift_type_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Breach counts and rates by hospital name, shift and incident type."""
    star = _star(spark, source_dir)
    return reports.breaches_by_shift_type(star.totals("shift_key", "incident_type"), star.dim_shift)


def cost_by_hospital_type_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Total cost and incidents by hospital name and incident type."""
    return reports.cost_by_hospital_type(_star(spark, source_dir).totals("incident_type"))


def triage_response_correlation_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Pearson correlation of triage and response minutes per incident type."""
    return reports.triage_response_correlation(_star(spark, source_dir).star())


def regional_response_rollup_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Incidents by group for each city, state, region and for all hospitals."""
    return reports.regional_response_rollup(
        _star(spark, source_dir).totals("incident_type"), read_feed(spark, source_dir, "hospitals"), read_feed(spark, source_dir, "incident_groups")
    )


def case_mix_breach_ratio_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each hospital's breaches against those its mix of types and shifts leads one to expect."""
    star = _star(spark, source_dir, checkpoint=True)
    return reports.case_mix_breach_ratio(star.totals("incident_type", "shift_key"), star.dim_hospital)


def peak_response_load_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """The most responses under way at once, per hospital and day."""
    return capacity.peak_response_load(_star(spark, source_dir).valid)


def staff_coverage_by_shift_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Active staff and incidents per hospital and shift."""
    return capacity.staff_coverage_by_shift(
        _star(spark, source_dir).valid, read_feed(spark, source_dir, "hospitals"), read_feed(spark, source_dir, "staff")
    )


def incident_event_timeline_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """The JSON events of every incident in order, with the time since the one before."""
    return incident_event_timeline(read_feed(spark, source_dir, "incident_events"))


def range_response_percentiles_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Store daily response time summaries, then answer every calendar month from them."""
    path = join_path(fresh_location(spark, "mart"), "daily_response_sketches")
    write_parquet(percentile_store.daily_response_sketches(core.core_rows(_star(spark, source_dir).valid, AUDIT_TIME)), path)
    sketches = spark.read.parquet(path)
    return percentile_store.range_response_percentiles(sketches, percentile_store.calendar_months(sketches))


def breach_alert_history_job(spark: SparkSession, source_dir: str, table: str | None = None) -> DataFrame:
    """Find the past hours with piled-up breaches, add those a table lacks, by default a new one, and return the table."""
    alerts = reports.breach_alert_history(core.core_rows(_star(spark, source_dir, checkpoint=True).valid, AUDIT_TIME))
    table = f"mart.{table or _run_name('breach_alert_history')}"
    append_missing(alerts.withColumn("window_date", F.col("window_start").cast("date")), table, ["window_start", "hospital_id"], "window_date")
    return spark.table(table).select(*alerts.columns)


# --- dashboard data (no filter chosen) ---------------------------------------------------


def build_dashboard_summary_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Replace the daily summary that answers the dashboard's filters and panels of figures, and return it."""
    path = join_path(fresh_location(spark, "mart"), "dashboard_summary")
    summary = dashboard.daily_summary(_star(spark, source_dir).totals("full_date", "incident_type"))
    return spark.table(_write_and_publish(spark, summary, "mart", "dashboard_summary", path))


def incident_detail_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Denormalized star rows behind the dashboard."""
    return _star(spark, source_dir).detail()


def filter_detail_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Dashboard rows with no hospital or type chosen (every row)."""
    return dashboard.filter_detail(_star(spark, source_dir).detail())


def filter_options_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Hospital names and incident types offered by the dashboard filters."""
    return dashboard.filter_options(_star(spark, source_dir).totals("incident_type"))


def headline_kpis_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Dashboard headline figures over every row."""
    return dashboard.headline_kpis(_star(spark, source_dir).totals())


def daily_trend_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Dashboard daily trend over every row."""
    return dashboard.daily_trend(_star(spark, source_dir).totals("full_date"))


def cost_by_hospital_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Dashboard cost per hospital name over every row."""
    return dashboard.cost_by_hospital(_star(spark, source_dir).totals())


def triage_vs_response_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Dashboard scatter points for every row."""
    return dashboard.triage_vs_response(dashboard.filter_detail(_star(spark, source_dir).detail()))


def detail_records_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Dashboard record table: every row, newest date first."""
    return dashboard.detail_records(dashboard.filter_detail(_star(spark, source_dir).detail()))


# --- integrity reports --------------------------------------------------------------------

STAR_COLUMN_RULES = [
    ColumnRule("dim_hospital", "hospital_id", "not_null"),
    ColumnRule("dim_hospital", "hospital_id", "max_length", 10),
    ColumnRule("dim_hospital", "hospital_name", "max_length", 150),
    ColumnRule("dim_hospital", "city", "max_length", 100),
    ColumnRule("dim_hospital", "state", "max_length", 50),
    ColumnRule("dim_hospital", "region", "max_length", 50),
    ColumnRule("dim_incident_type", "incident_type", "not_null"),
    ColumnRule("dim_incident_type", "incident_type", "max_length", 100),
    ColumnRule("dim_date", "day_of_week", "max_length", 10),
    ColumnRule("dim_date", "month_name", "max_length", 10),
    ColumnRule("fact_emergency_response", "incident_id", "not_null"),
    ColumnRule("fact_emergency_response", "date_key", "not_null"),
    ColumnRule("fact_emergency_response", "hospital_key", "not_null"),
    ColumnRule("fact_emergency_response", "incident_type_key", "not_null"),
    ColumnRule("fact_emergency_response", "shift_key", "not_null"),
]


def duplicate_key_report_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Key values found more than once where a feed's key should be unique."""
    checks = [
        ("incidents", "incident_id"),
        ("hospitals", "hospital_id"),
        ("staff", "staff_id"),
        ("incident_events", "event_id"),
        ("incident_groups", "incident_type"),
    ]
    parts = [duplicate_keys(read_feed(spark, source_dir, t), t, k) for t, k in checks]
    return reduce(DataFrame.unionByName, parts)


def orphan_key_report_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Reference values that point at no parent row."""
    hospitals = read_feed(spark, source_dir, "hospitals")
    incidents = read_feed(spark, source_dir, "incidents")
    return reduce(
        DataFrame.unionByName,
        [
            orphan_keys(incidents, "incidents", "hospital_id", hospitals, "hospitals", "hospital_id"),
            orphan_keys(read_feed(spark, source_dir, "staff"), "staff", "hospital_id", hospitals, "hospitals", "hospital_id"),
            orphan_keys(
                read_feed(spark, source_dir, "incident_events"), "incident_events", "incident_id",
                incidents, "incidents", "incident_id",
            ),
        ],
    )


def column_rule_violations_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """NOT NULL and length rule breaches in the built star tables, one row per rule."""
    star = _star(spark, source_dir, checkpoint=True)
    tables = {
        "dim_hospital": star.dim_hospital,
        "dim_incident_type": star.dim_incident_type,
        "dim_date": star.dim_date,
        "fact_emergency_response": star.fact_rows,
    }
    return column_violations(tables, STAR_COLUMN_RULES)


def load_quality_summary_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row per data-quality check of a load, always present."""
    return load_quality_summary(
        read_feed(spark, source_dir, "incidents"),
        read_feed(spark, source_dir, "hospitals"),
        read_feed(spark, source_dir, "staff"),
        read_feed(spark, source_dir, "incident_events"),
    )


def monitor_feed_quality_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Daily share of unusable values per column of the incident feed, with an alarm on a rise."""
    return monitor_feed_quality(read_feed(spark, source_dir, "incidents"))


def stage_staff_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stage the roster unchanged as stg_staff and return the staged copy."""
    path = join_path(fresh_location(spark, "staging"), "stg_staff")
    return spark.table(_write_and_publish(spark, read_feed(spark, source_dir, "staff"), "core", "stg_staff", path))


# --- normalized dimensions ---------------------------------------------------------------


def _normalized(spark: SparkSession, source_dir: str) -> dict[str, DataFrame]:
    """The six normalized dimensions of a feed folder, by name."""
    hospitals = read_feed(spark, source_dir, "hospitals")
    groups = read_feed(spark, source_dir, "incident_groups")
    star = _star(spark, source_dir)
    regions = normalized.dim_region(hospitals)
    states = normalized.dim_state(hospitals, regions)
    cities = normalized.dim_city(hospitals, states)
    group_dim = normalized.dim_incident_group(groups)
    return {
        "dim_region": regions,
        "dim_state": states,
        "dim_city": cities,
        "dim_hospital_norm": normalized.dim_hospital_norm(star.dim_hospital, cities, states),
        "dim_incident_group": group_dim,
        "dim_incident_type_norm": normalized.dim_incident_type_norm(star.dim_incident_type, groups, group_dim),
    }


def dim_region_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Normalized region dimension."""
    return normalized.dim_region(read_feed(spark, source_dir, "hospitals"))


def dim_state_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Normalized state dimension, each state linked to its region."""
    hospitals = read_feed(spark, source_dir, "hospitals")
    return normalized.dim_state(hospitals, normalized.dim_region(hospitals))


def dim_city_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Normalized city dimension: one row per city and state pair."""
    hospitals = read_feed(spark, source_dir, "hospitals")
    return normalized.dim_city(hospitals, normalized.dim_state(hospitals, normalized.dim_region(hospitals)))


def dim_hospital_norm_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Normalized hospital dimension with a city key in place of the location."""
    hospitals = read_feed(spark, source_dir, "hospitals")
    states = normalized.dim_state(hospitals, normalized.dim_region(hospitals))
    return normalized.dim_hospital_norm(dim_hospital(hospitals), normalized.dim_city(hospitals, states), states)


def dim_incident_group_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Normalized incident group dimension."""
    return normalized.dim_incident_group(read_feed(spark, source_dir, "incident_groups"))


def dim_incident_type_norm_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Normalized incident type dimension with its group key."""
    groups = read_feed(spark, source_dir, "incident_groups")
    types = _star(spark, source_dir).dim_incident_type
    return normalized.dim_incident_type_norm(types, groups, normalized.dim_incident_group(groups))


def build_normalized_schema_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write the six normalized dimensions, then follow the hierarchy back from the written tables."""
    root = fresh_location(spark, "normalized")
    for name, df in _normalized(spark, source_dir).items():
        _write_and_publish(spark, df, "core", name, join_path(root, name))

    def written(name: str) -> DataFrame:
        return spark.read.parquet(join_path(root, name))

    hierarchy = normalized.hierarchy_check(
        written("dim_hospital_norm"), written("dim_city"), written("dim_state"), written("dim_region")
    )
    return normalized.verify_hierarchy(hierarchy, _star(spark, source_dir).dim_hospital)


# --- raw landing and the natural-key core --------------------------------------------------

# Audit time stamped on rows by the jobs below, fixed so reruns compare equal.
AUDIT_TIME = datetime.datetime(2026, 7, 1, 0, 0, 0)


def _run_name(name: str) -> str:
    """A table name of its own for this run."""
    return f"{name}_{uuid.uuid4().hex[:12]}"


def land_raw_incidents_job(spark: SparkSession, source_dir: str, table: str | None = None) -> DataFrame:
    """Append the whole incident feed, typed, to a raw landing table, by default a new one, and return the table."""
    landed = core.land_raw_incidents(read_feed(spark, source_dir, "incidents"), AUDIT_TIME)
    return spark.table(append_to_table(landed, "raw", table or _run_name("incidents_landing")))


def land_incident_events_job(spark: SparkSession, source_dir: str, table: str | None = None) -> DataFrame:
    """Append the JSON incident events, payload parsed, to a raw landing table, by default a new one, and return the table."""
    landed = core.land_incident_events(read_feed(spark, source_dir, "incident_events"), AUDIT_TIME)
    return spark.table(append_to_table(landed, "raw", table or _run_name("incident_events_landing")))


def _write_core(spark: SparkSession, source_dir: str, database: str = "core") -> tuple[str, str, str]:
    """Replace core_fact and core_hospital; return (fact table, hospital table, root folder)."""
    root = fresh_location(spark, "core")
    star = _star(spark, source_dir, checkpoint=True)
    fact = _write_and_publish(
        spark, core.core_fact(star.valid, AUDIT_TIME), database, "core_fact", join_path(root, "core_fact"), "overwrite"
    )
    hosp = _write_and_publish(
        spark,
        core.core_hospital(read_feed(spark, source_dir, "hospitals")),
        database,
        "core_hospital",
        join_path(root, "core_hospital"),
        "overwrite",
    )
    return fact, hosp, root


def load_core_fact_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Replace the natural-key core fact and return it."""
    fact, _, _ = _write_core(spark, source_dir)
    return spark.table(fact)


def load_core_hospital_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Replace the core hospital table and return it."""
    path = join_path(fresh_location(spark, "core"), "core_hospital")
    hospitals = core.core_hospital(read_feed(spark, source_dir, "hospitals"))
    return spark.table(_write_and_publish(spark, hospitals, "core", "core_hospital", path))


def daily_hospital_metrics_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Daily metrics per raw hospital id over the core fact rows."""
    return reports.daily_hospital_metrics(core.core_rows(_star(spark, source_dir).valid, AUDIT_TIME))


def incidents_by_source_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Core fact incidents reported through the 911 channel, with the caller language."""
    return reports.incidents_by_source(core.core_rows(_star(spark, source_dir).valid, AUDIT_TIME), "911")


# --- governance ----------------------------------------------------------------------------


def mask_cost_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """The analyst's view of cost: rounded to the nearest hundred."""
    return governance.mask_cost(core.core_fact(_star(spark, source_dir, checkpoint=True).valid, AUDIT_TIME), governance.ANALYST)


def restrict_hospitals_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """The executive's hospitals: state CA only."""
    return governance.restrict_hospitals(
        core.core_hospital(read_feed(spark, source_dir, "hospitals")), governance.EXECUTIVE, "CA"
    )


def role_cost_by_hospital_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """The executive's masked costs per visible hospital (state CA)."""
    return governance.role_cost_by_hospital(
        core.core_rows(_star(spark, source_dir).valid, AUDIT_TIME),
        core.core_hospital(read_feed(spark, source_dir, "hospitals")),
        governance.EXECUTIVE,
        "CA",
    )


def publish_role_views_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load the core tables, then publish every role's views under the default grants."""
    fact, hosp, _ = _write_core(spark, source_dir)
    return governance.publish_role_views(spark, {"core_fact": fact, "core_hospital": hosp}, "mart")


def classify_tables_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load the core tables and label them: the fact SENSITIVE, hospitals INTERNAL."""
    fact, hosp, _ = _write_core(spark, source_dir)
    return governance.classify_tables(
        spark, {"core_fact": (fact, "SENSITIVE"), "core_hospital": (hosp, "INTERNAL")}
    )


# --- layout --------------------------------------------------------------------------------

# Range read by the time-range jobs: mid-February up to April, half open.
RANGE_START = datetime.datetime(2026, 2, 15, 0, 0, 0)
RANGE_END = datetime.datetime(2026, 4, 1, 0, 0, 0)
# Key looked up by the lookup job.
LOOKUP_HOSPITAL_ID = "H000000001"
LOOKUP_INCIDENT_TYPE = "Trauma"

MONTHLY_COLUMNS = [
    "response_key", "incident_id", "incident_ts", "date_key", "hospital_key", "incident_type_key", "shift_key",
    "severity", "patient_count", "triage_minutes", "ambulance_eta_minutes", "response_duration_minutes",
    "cost_usd", "is_breach_sla", "created_at", "incident_month",
]


def _monthly_fact(spark: SparkSession, source_dir: str) -> str:
    """Write the numbered fact with its incident time into monthly partitions; return the folder."""
    star = _star(spark, source_dir, checkpoint=True)
    # Numbering moves whole rows; the time as sent and the stored form of the metadata are not in this table.
    keyed = dense_sequence(star.fact_rows.drop("incident_ts", "metadata_norm"), FACT_ORDER, "response_key")
    rows = layout.with_month(
        keyed.withColumn("incident_ts", F.col("event_ts")).withColumn("created_at", core.audit_time(AUDIT_TIME))
    ).select(*MONTHLY_COLUMNS)
    path = join_path(fresh_location(spark, "layout"), "fact_emergency_response_monthly")
    # A full load replaces the whole monthly table. Rows numbered by time lie in ranges of months.
    layout.write_partitioned(rows, path, "incident_month", mode="overwrite", in_ranges=True)
    return path


def write_fact_by_month_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write the numbered fact into monthly partitions and return the table."""
    return spark.read.parquet(_monthly_fact(spark, source_dir)).select(*MONTHLY_COLUMNS)


def read_fact_time_range_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows of the monthly table in the fixed range, reading only the months it touches."""
    path = _monthly_fact(spark, source_dir)
    return layout.read_time_range(spark, path, RANGE_START, RANGE_END).select(*MONTHLY_COLUMNS)


def range_daily_metrics_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Daily metrics per hospital key over the fixed range of the monthly table."""
    path = _monthly_fact(spark, source_dir)
    rows = layout.read_time_range(spark, path, RANGE_START, RANGE_END)
    return rows.groupBy("date_key", "hospital_key").agg(
        F.count(F.lit(1)).alias("incident_count"),
        count_true("is_breach_sla").alias("sla_breach_count"),
        F.sum("cost_usd").alias("total_cost_usd"),
    )


def write_fact_by_day_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write the numbered fact with one partition per date key and return the table."""
    path = join_path(fresh_location(spark, "layout"), "fact_emergency_response_daily")
    layout.write_partitioned(_star(spark, source_dir, checkpoint=True).fact(), path, "date_key")
    return spark.read.parquet(path).select(*FACT_COLUMNS)


def write_fact_clustered_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rewrite the core fact clustered on date, hospital and type and return it."""
    path = join_path(fresh_location(spark, "layout"), "core_fact_clustered")
    layout.write_clustered(
        core.core_fact(_star(spark, source_dir, checkpoint=True).valid, AUDIT_TIME), path, ["event_date", "hospital_id", "incident_type"]
    )
    return spark.read.parquet(path).select(*CORE_FACT_COLUMNS)


def lookup_fact_by_key_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write the core fact for lookups, then read the rows of one hospital and type."""
    path = join_path(fresh_location(spark, "layout"), "core_fact_lookup")
    layout.write_for_lookup(
        core.core_fact(_star(spark, source_dir, checkpoint=True).valid, AUDIT_TIME), path, ["hospital_id", "incident_type"]
    )
    return layout.lookup(
        spark, path, {"hospital_id": LOOKUP_HOSPITAL_ID, "incident_type": LOOKUP_INCIDENT_TYPE}
    ).select(*CORE_FACT_COLUMNS)


GRID_COLUMNS = ["event_date", "hospital_id", "incident_type"]


def optimize_fact_layout_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Store the core fact so that a filter on date, hospital or type alone skips most files; report the files left."""
    path = join_path(fresh_location(spark, "layout"), "core_fact_grid")
    layout.write_grid(core.core_fact(_star(spark, source_dir, checkpoint=True).valid, AUDIT_TIME), path, GRID_COLUMNS)
    return layout.files_left_by_value(spark, path, GRID_COLUMNS)


# --- maintenance ---------------------------------------------------------------------------


def refresh_daily_metrics_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Store metrics up to the median incident id, then refresh the dates the later incidents touch."""
    incidents = read_feed(spark, source_dir, "incidents")
    cutoff = maintenance.exact_median(incidents, "incident_id")
    rows = core.core_rows(_star(spark, source_dir, checkpoint=True).valid, AUDIT_TIME)
    store = f"mart.{_run_name('daily_hospital_metrics')}"
    maintenance.store_daily_metrics(rows.where(F.col("incident_id") <= F.lit(cutoff)), store)
    maintenance.refresh_daily_metrics(rows, rows.where(F.col("incident_id") > F.lit(cutoff)), store)
    return spark.table(store).select(
        "event_date", "hospital_id", "incident_count", "avg_response_duration", "avg_triage_minutes", "sla_breach_count"
    )


def incremental_fact_load_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load incidents up to the median id, then append only the later arrivals newer than the store."""
    incidents = read_feed(spark, source_dir, "incidents")
    cutoff = maintenance.exact_median(incidents, "incident_id")
    valid = _star(spark, source_dir, checkpoint=True).valid
    path = join_path(fresh_location(spark, "core"), "core_fact_incremental")
    return maintenance.incremental_core_load(
        spark,
        valid.where(F.col("incident_id") <= F.lit(cutoff)),
        valid.where(F.col("incident_id") > F.lit(cutoff)),
        path,
        AUDIT_TIME,
    )


def snapshot_fact_table_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load the core fact, then snapshot it into a separate table with its own files."""
    fact, _, root = _write_core(spark, source_dir)
    run_id = root.rsplit("-", 1)[-1]
    target = f"core.core_fact_snapshot_{run_id}"
    return layout.snapshot_table(spark, fact, target, join_path(root, "core_fact_snapshot")).select(*CORE_FACT_COLUMNS)


def merge_incident_corrections_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Store the versions of all incidents, then write and return the current one of each."""
    root = fresh_location(spark, "core")
    corrections.apply_delivery(spark, corrections.read_delivery(spark, join_path(source_dir, "incidents.parquet")), join_path(root, "incident_versions"), stored=False)
    current = corrections.current_incidents(spark.read.parquet(join_path(root, "incident_versions")))
    return spark.table(_write_and_publish(spark, current, "core", "current_incidents", join_path(root, "current_incidents")))


# --- warehouse layers and forecasting ------------------------------------------------------


def create_layered_tables_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Create the layered tables, land the raw feeds into the raw layer, and list every table with its rows."""
    root = fresh_location(spark, "warehouse")
    # Databases named for this run, so tables published by other jobs are never reused.
    prefix = f"w{root.rsplit('-', 1)[-1]}_"
    tables = warehouse.create_layered_tables(spark, root, prefix=prefix)
    warehouse.append_to_table(
        spark,
        f"{prefix}raw.incidents_landing",
        core.land_raw_incidents(read_feed(spark, source_dir, "incidents"), AUDIT_TIME),
    )
    warehouse.append_to_table(
        spark,
        f"{prefix}raw.incident_events_landing",
        core.land_incident_events(read_feed(spark, source_dir, "incident_events"), AUDIT_TIME),
    )
    counts = [
        spark.table(f"`{r['database_name']}`.`{r['table_name']}`").agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(r["database_name"]).alias("database_name"), F.lit(r["table_name"]).alias("table_name"), "row_count"
        )
        for r in tables.select("database_name", "table_name").collect()
    ]
    return tables.join(reduce(DataFrame.unionByName, counts), ["database_name", "table_name"])


def load_declared_star_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Create the declared tables and load the star into them, rejected rows aside; return counts per table."""
    root = fresh_location(spark, "warehouse")
    prefix = f"w{root.rsplit('-', 1)[-1]}_"
    warehouse.create_layered_tables(spark, root, prefix=prefix)
    return load_declared_star(spark, _star(spark, source_dir, checkpoint=True), f"{prefix}core")


def incident_volume_forecast_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Two-week daily incident forecast per known hospital from the star rows, with its name."""
    shared_root(spark)
    # Daily counts are read by several model branches; materialize them once.
    totals = _star(spark, source_dir).totals("full_date").select("hospital_id", "full_date", "incidents")
    daily = forecast.daily_counts(totals.checkpoint(eager=True))
    predicted = forecast.fit_and_forecast(daily)
    names = read_feed(spark, source_dir, "hospitals").select("hospital_id", "hospital_name")
    return predicted.join(names, "hospital_id").select(
        "hospital_id", "hospital_name", "forecast_date", "day_of_week", "predicted_incidents", "level", "weekday_factor"
    )


def backtest_volume_forecast_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """The forecast of the feed's last two weeks from earlier incidents alone, beside what happened."""
    shared_root(spark)
    rows = _star(spark, source_dir).valid.groupBy("hospital_id", F.col("event_ts").cast("date").alias("full_date"))
    totals = rows.agg(F.count(F.lit(1)).alias("incidents")).checkpoint(eager=True)
    return forecast.backtest_volume_forecast(totals, read_feed(spark, source_dir, "hospitals"))


# --- streaming -----------------------------------------------------------------------------


def stream_window_kpis_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Run the windowed KPI stream over the recorded events present now and return what it appended."""
    root = fresh_location(spark, "stream")
    events = read_recorded_events(spark, source_dir)
    run_available(windowed_kpis(events), join_path(root, "kpis"), join_path(root, "checkpoint"))
    return spark.read.parquet(join_path(root, "kpis")).select(*KPI_COLUMNS)


def sla_breach_alerts_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Run the breach alert stream over the recorded events present now and return the alerts raised."""
    alerts = breach_alerts(read_recorded_events(spark, source_dir))
    table = f"mart.{_run_name('sla_breach_alerts')}"
    raise_alerts(alerts, table, join_path(fresh_location(spark, "stream"), "checkpoint"), available_now=True).awaitTermination()
    return spark.table(table).select(*alerts.columns)


def stream_incident_load_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load the recorded events present now as a stream, each incident once, and return the stored table."""
    events = read_recorded_events(spark, source_dir)
    table = f"core.{_run_name('stream_incidents')}"
    checkpoint = join_path(fresh_location(spark, "stream"), "checkpoint")
    load_incident_stream(events, table, f"{table}_rejected", checkpoint, available_now=True).awaitTermination()
    return spark.table(table).select(*LOADED_COLUMNS)

"""Each job against its DuckDB reference SQL on the sf0.01 feeds."""

import datetime
import decimal
import glob
import math
import os
from collections import Counter

import duckdb
import pytest

from ambulytics.plans import jobs
from ambulytics.plans.reference_sql import reference_sql

CASES = {
    "validate_incident_feed": "incident_rule_violations",
    "dim_date": "dim_date",
    "dim_incident_type": "dim_incident_type",
    "dim_hospital": "dim_hospital",
    "top_triage_delays": "top_triage_delays",
    "rolling_sla_breaches": "rolling_sla_breaches",
    "response_percentiles": "response_percentiles",
    "daily_incident_delta": "daily_incident_delta",
    "breaches_by_shift_type": "breaches_by_shift_type",
    "cost_by_hospital_type": "cost_by_hospital_type",
    "triage_response_correlation": "triage_response_correlation",
    "incident_detail": "incident_detail",
    "filter_options": "filter_options",
    "headline_kpis": "headline_kpis",
    "daily_trend": "daily_trend",
    "cost_by_hospital": "cost_by_hospital",
    "build_star_schema": "build_star_schema",
    "duplicate_key_report": "duplicate_key_report",
    "orphan_key_report": "orphan_key_report",
    "column_rule_violations": "column_rule_violations",
    "load_quality_summary": "load_quality_summary",
    "dim_region": "dim_region",
    "dim_state": "dim_state",
    "dim_city": "dim_city",
    "dim_hospital_norm": "dim_hospital_norm",
    "dim_incident_group": "dim_incident_group",
    "dim_incident_type_norm": "dim_incident_type_norm",
    "build_normalized_schema": "build_normalized_schema",
    "daily_hospital_metrics": "daily_hospital_metrics",
    "refresh_daily_metrics": "daily_hospital_metrics",
    "incidents_by_source": "incidents_by_source",
    "mask_cost": "mask_cost",
    "role_cost_by_hospital": "role_cost_by_hospital",
    "publish_role_views": "publish_role_views",
    "write_fact_by_month": "write_fact_by_month",
    "read_fact_time_range": "read_fact_time_range",
    "range_daily_metrics": "range_daily_metrics",
    "incremental_fact_load": "incremental_fact_load",
    "stream_window_kpis": "stream_window_kpis",
    "sla_breach_alerts": "sla_breach_alerts",
    "daily_hospital_kpis": "daily_hospital_kpis",
    "stream_incident_load": "stream_incident_load",
    "peak_response_load": "peak_response_load",
    "load_declared_star": "load_declared_star",
    "regional_response_rollup": "regional_response_rollup",
    "breach_alert_history": "breach_alert_history",
    "incident_event_timeline": "incident_event_timeline",
    "staff_coverage_by_shift": "staff_coverage_by_shift",
    "case_mix_breach_ratio": "case_mix_breach_ratio",
    "monitor_feed_quality": "monitor_feed_quality",
    "merge_incident_corrections": "merge_incident_corrections",
    "build_dashboard_summary": "dashboard_summary",
}


def norm(v):
    if isinstance(v, bool) or v is None:
        return v
    if isinstance(v, (float, decimal.Decimal)):
        f = float(v)
        return "nan" if math.isnan(f) else round(f, 6) + 0.0
    if isinstance(v, (datetime.date, datetime.datetime)):
        return v.isoformat()
    return v


@pytest.fixture(scope="module")
def feeds(data_dir):
    folder = os.path.join(data_dir, "sf0.01")
    con = duckdb.connect()
    for f in glob.glob(os.path.join(folder, "*.parquet")):
        name = os.path.basename(f)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{f}')")
    return folder, con


@pytest.mark.parametrize("job, sql", sorted(CASES.items()))
def test_job_matches_reference_sql(spark, feeds, job, sql):
    folder, con = feeds
    got = Counter(tuple(norm(x) for x in r) for r in getattr(jobs, f"{job}_job")(spark, folder).collect())
    expected = Counter(tuple(norm(x) for x in r) for r in con.execute(reference_sql(sql)).fetchall())
    assert got == expected

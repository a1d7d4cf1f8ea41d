import os

import pytest
from pyspark.sql import functions as F

from ambulytics.plans import jobs, reports
from ambulytics.plans.star import StarModel
from ambulytics.sources.feeds import read_feed

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas", "PythonUDF")

PLANNED = [
    "validate_incident_feed", "dim_date", "dim_incident_type", "top_triage_delays", "rolling_sla_breaches",
    "response_percentiles", "approx_response_percentiles", "daily_incident_delta", "breaches_by_shift_type",
    "triage_response_correlation", "headline_kpis", "daily_trend", "cost_by_hospital", "detail_records",
    "duplicate_key_report", "orphan_key_report", "load_quality_summary", "daily_hospital_metrics",
    "incidents_by_source", "role_cost_by_hospital",
]


@pytest.mark.parametrize("job", PLANNED)
def test_plans_stay_in_the_jvm(spark, data_dir, job):
    df = getattr(jobs, f"{job}_job")(spark, os.path.join(data_dir, "sf0.001"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert not any(node in plan for node in PYTHON_NODES)


def test_daily_counts_sum_to_fact_rows(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.01")
    model = StarModel(read_feed(spark, folder, "incidents"), read_feed(spark, folder, "hospitals"))
    fact = model.fact()
    kpis = reports.daily_hospital_kpis(fact, model.dim_hospital)
    assert kpis.agg(F.sum("incident_count")).first()[0] == fact.where(F.col("incident_id").isNotNull()).count()
    star_days = reports.daily_incident_delta(model.totals("full_date")).agg(F.sum("incident_count")).first()[0]
    assert star_days == model.star().count() == fact.where(F.col("hospital_key").isNotNull()).count()

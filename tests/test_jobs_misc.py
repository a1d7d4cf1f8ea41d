import os
from collections import defaultdict

from ambulytics.plans import jobs, reports, warehouse
from ambulytics.plans.star import StarModel
from ambulytics.sources.feeds import read_feed


def test_approx_percentiles_within_stated_rank_error(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.01")
    valid = StarModel(read_feed(spark, folder, "incidents"), read_feed(spark, folder, "hospitals")).valid
    durations = defaultdict(list)
    for r in valid.select("incident_type", "response_duration_minutes").collect():
        durations[r[0]].append(r[1])
    rows = reports.approx_response_percentiles(valid).collect()
    assert len(rows) == len(durations)
    for r in rows:
        values = durations[r.incident_type]
        n = len(values)
        assert r.incident_count == n
        for p, got in ((0.5, r.p50_response_min), (0.9, r.p90_response_min)):
            assert got in values
            smaller = sum(v < got for v in values)
            at_most = sum(v <= got for v in values)
            assert smaller <= (p + 0.01) * n and at_most >= (p - 0.01) * n


def test_layered_tables_are_typed_and_idempotent(spark, scratch):
    listing = warehouse.create_layered_tables(spark, scratch + "/wh", prefix="t_")
    again = warehouse.create_layered_tables(spark, scratch + "/wh", prefix="t_")
    assert listing.count() == again.count() == sum(len(t) for t in warehouse.LAYERED_TABLES.values())
    schema = dict((f.name, f.dataType.simpleString()) for f in spark.table("t_raw.incidents_landing").schema.fields)
    assert schema["incident_ts"] == "timestamp_ntz" and schema["cost_usd"] == "decimal(12,2)"
    parts = spark.sql("DESCRIBE TABLE EXTENDED t_core.fact_emergency_response_monthly").collect()
    assert any("incident_month" in str(r) for r in parts)
    assert spark.table("t_mart.daily_hospital_metrics").count() == 0


def test_registered_layer_job_lands_the_feeds(spark, data_dir):
    rows = {r.table_name: r.row_count for r in jobs.create_layered_tables_job(spark, os.path.join(data_dir, "sf0.001")).collect()}
    incidents = read_feed(spark, os.path.join(data_dir, "sf0.001"), "incidents").count()
    assert rows["incidents_landing"] == incidents
    assert rows["core_fact"] == 0

import datetime
import random
import re
from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from sample import HOSPITALS, SAMPLE, incident_row, sample_hospitals, sample_incidents

from ambulytics.operators import layout
from ambulytics.plans import capacity, core, dashboard, declared, percentile_store, reports, warehouse
from ambulytics.plans.declared import load_declared_star
from ambulytics.plans.star import StarModel
from ambulytics.plans.timeline import incident_event_timeline
from ambulytics.sources.schemas import INCIDENT_EVENTS
from ambulytics.sources.sinks import append_missing, publish, write_parquet

DAY = datetime.datetime(2026, 1, 5)


def response(incident, start, end, hospital="H001"):
    """An incident under way between two minutes after midnight of the first day."""
    row = list(incident_row(incident, 5, 0, hospital, "Fall", 3, 5, 1, 10, "911"))
    row[6], row[7] = ((DAY + datetime.timedelta(minutes=m)).strftime("%Y-%m-%d %H:%M:%S") for m in (start, end))
    return tuple(row)


def valid(spark, rows):
    return StarModel(spark.createDataFrame(rows, sample_incidents(spark).schema), sample_hospitals(spark)).valid


def test_peaks_by_hand(spark):
    rows = [
        response(1, 1400, 1500),  # across midnight
        response(2, 1410, 1430), response(2, 1410, 1430), response(2, 1420, 1460),  # sent again, then corrected
        response(3, 1430, 1450), response(4, 1460, 1470), response(5, 10, 10), response(6, 20, 15),
    ]
    found = {r["load_date"].day: (r["peak_responses"], r["peak_ts"]) for r in capacity.peak_response_load(valid(spark, rows)).collect()}
    # At minute 1460 the second incident has just ended, while the first still runs from the day before.
    assert found == {5: (3, DAY + datetime.timedelta(minutes=1430)), 6: (2, DAY + datetime.timedelta(minutes=1460))}


def test_peaks_equal_a_count_of_overlaps(spark):
    rng = random.Random(8)
    rows = []
    for k in range(300):
        start = rng.randrange(0, 6000)
        rows += [response(k % 250, start, start + rng.choice([5, 60, 900, 3000]), rng.choice(["H001", "H002"]))] * rng.choice([1, 2])
    spans = {(r[2], r[0], r[6], r[7]) for r in rows}
    expected = {}
    for hospital, _, moment, _ in spans:
        load = len({i for h, i, start, end in spans if h == hospital and start <= moment < end})
        key = hospital, moment[:10]
        expected[key] = min(expected.get(key, (0, "")), (-load, moment))
    found = {(r["hospital_id"], str(r["load_date"])): (-r["peak_responses"], str(r["peak_ts"])) for r in capacity.peak_response_load(valid(spark, rows)).collect()}
    assert found == expected


def test_peak_load_meets_by_day_once_and_summed_by_second(spark):
    """Repeated rows, a rerouted incident and one without a hospital beside one that stays open overnight."""
    day = 24 * 60
    rows = [
        response(1, 60, day + 120), response(1, 60, day + 120), response(2, 70, 80), response(2, 75, 90),
        response(3, day + 30, day + 40), response(4, day + 40, day + 50), response(5, 10, 20, None), response(6, 50, 50),
    ]
    peaks = capacity.peak_response_load(valid(spark, rows))
    found = sorted((r["hospital_id"], r["peak_responses"], r["peak_ts"]) for r in peaks.collect())
    assert found == [("H001", 2, DAY + datetime.timedelta(minutes=70)), ("H001", 2, DAY + datetime.timedelta(minutes=day + 30))]
    plan = peaks._jdf.queryExecution().optimizedPlan().toString()
    assert "Join" not in plan
    assert re.search(r"Window [^\n]*AS within_day[^\n]*\n[^\n]*Aggregate ", plan)
    assert capacity.peak_response_load(valid(spark, rows[6:])).count() == 0


@pytest.mark.parametrize("names, types", [((), ()), (("Mercy General",), ()), (("Bay Medical", "Mercy General"), ("Trauma", "Stroke"))])
def test_panels_are_the_same_from_the_stored_summary(spark, scratch, names, types):
    extra = [(*incident_row(1, 5, 9, "H001", "Stroke", 5, 5, 50, 1, "911")[:8], None, *incident_row(1, 5, 9, "H001", "Stroke", 5, 5, 50, 1, "911")[9:12], None, "{}")]
    model = StarModel(sample_incidents(spark, extra), sample_hospitals(spark))
    path = f"{scratch}/summary"
    write_parquet(dashboard.daily_summary(model.totals("full_date", "incident_type")), path)
    stored = dashboard.filter_detail(dashboard.summary_totals(spark.read.parquet(path)), names, types)
    whole = dashboard.filter_detail(model.totals("full_date", "incident_type"), names, types)
    for panel in (dashboard.filter_options, dashboard.headline_kpis, dashboard.daily_trend, dashboard.cost_by_hospital):
        assert panel(stored).collect() == panel(whole).collect()
        assert panel(stored).schema.simpleString() == panel(whole).schema.simpleString()


def test_declared_load_sets_rejected_rows_aside(spark, scratch):
    hospitals = [("H001", "Mercy General", "Sacramento", "CA", "West", 1, 1), ("H002", "x" * 151, "c" * 101, "CA", "West", 1, 1), ("H00000000003", None, None, "CA", "West", 1, 1)]
    extra = [incident_row(1, 5, 9, "H001", "t" * 101, 5, 5, 50, 1, "911"), incident_row(2, 5, 9, None, "Stroke", 5, 5, 50, 1, "911")]
    warehouse.create_layered_tables(spark, f"{scratch}/tables", prefix="declared_")
    spark.sql("ALTER TABLE declared_core.dim_hospital SET TBLPROPERTIES ('classification' = 'INTERNAL')")
    for _ in range(2):  # a rerun replaces the rows
        model = StarModel(sample_incidents(spark, extra), sample_hospitals(spark, hospitals), checkpoint=True)
        counts = {r["table_name"]: tuple(r)[1:] for r in load_declared_star(spark, model, "declared_core").collect()}
        at_first = sum(r[3] == "H001" for r in SAMPLE)
        assert counts == {
            "dim_date": (7, 7, 0), "dim_shift": (3, 3, 0), "dim_hospital": (3, 1, 2), "dim_incident_type": (5, 4, 1),
            "fact_emergency_response": (12, at_first, 12 - at_first),
        }
    rejected = {r["hospital_id"]: set(r["broken_rules"]) for r in spark.table("declared_core.rejected_dim_hospital").collect()}
    assert rejected == {"H002": {"hospital_name longer than 150", "city longer than 100"}, "H00000000003": {"hospital_id longer than 10"}}
    reasons = {r["incident_id"]: r["broken_rules"] for r in spark.table("declared_core.rejected_fact_emergency_response").collect()}
    assert reasons[1] == ["incident_type_key of a rejected row"] and reasons[2] == ["hospital_key missing"] and reasons[1002] == ["hospital_key of a rejected row"]
    assert spark.sql("SHOW TBLPROPERTIES declared_core.dim_hospital ('classification')").first()["value"] == "INTERNAL"
    assert "varchar(150)" in spark.sql("SHOW CREATE TABLE declared_core.dim_hospital").first()[0].lower()


def test_declared_load_leaves_the_fact_where_it_lies(spark, scratch, monkeypatch):
    """No join deals the fact out by key; a hospital id that comes twice gives an incident two rows, each judged by its own hospital."""
    plans = {}

    def replace(session, table, rows):
        plans[table] = rows._jdf.queryExecution().executedPlan().toString()
        warehouse.replace_rows(session, table, rows)

    monkeypatch.setattr(declared, "replace_rows", replace)
    warehouse.create_layered_tables(spark, f"{scratch}/tables", prefix="still_")
    hospitals = sample_hospitals(spark, [*HOSPITALS, ("H001", "x" * 151, "Sacramento", "CA", "West", 1, 1)])
    model = StarModel(sample_incidents(spark), hospitals, checkpoint=True)
    counts = {r["table_name"]: tuple(r)[1:] for r in load_declared_star(spark, model, "still_core").collect()}
    at_first = sum(r[3] == "H001" for r in SAMPLE)
    assert counts["dim_hospital"] == (4, 3, 1) and counts["fact_emergency_response"] == (10, 10, at_first)
    assert "SortMergeJoin" not in plans["still_core.fact_emergency_response"] + plans["still_core.rejected_fact_emergency_response"]


def test_rollup_keeps_nameless_cities_apart_from_totals(spark):
    hospitals = [("H001", "a", None, "CA", "West", 1, 1), ("H002", "b", "Oakland", "CA", "West", 1, 1), ("H003", "c", None, "ca", "West", 1, 1)]
    groups = spark.createDataFrame([("Stroke", "Neuro")], "incident_type string, incident_group_name string")
    model = StarModel(sample_incidents(spark), sample_hospitals(spark, hospitals))
    rows = [tuple(r)[:6] for r in reports.regional_response_rollup(model.totals("incident_type"), model.hospitals, groups).collect()]
    assert len(set(rows)) == len(rows)
    assert {level: sum(r[5] for r in rows if r[0] == level) for level in reports.LEVELS} == dict.fromkeys(reports.LEVELS, 10)
    assert ("city", "West", "CA", None, "Neuro", 1) in rows and ("state", "West", "CA", None, None, 6) in rows and ("total", None, None, None, "Neuro", 2) in rows


def test_a_second_backfill_of_alerts_adds_nothing(spark):
    rows = [incident_row(k, 5, 9, "H001", "Fall", 3, 5, 50, 10, "911") for k in (1, 2, 2, 2, 3)]
    alerts = reports.breach_alert_history(core.core_rows(valid(spark, rows)))
    for _ in range(2):
        append_missing(alerts.withColumn("day", F.col("window_start").cast("date")), "mart.backfilled", ["window_start", "hospital_id"], "day")
    found = sorted(spark.table("mart.backfilled").collect(), key=lambda r: r["window_start"])
    assert [(r["window_start"].strftime("%H:%M"), r["incident_count"], r["breach_count"], r["breach_rate"]) for r in found] == [(t, 3, 3, 1.0) for t in ("08:30", "08:45", "09:00", "09:15")]
    assert reports.breach_alert_history(core.core_rows(valid(spark, rows[:4]))).count() == 0


def test_timeline_by_hand(spark):
    rows = [
        ("b", 1, '{"type": "on_scene", "at": "2026-01-05T08:15:00"}'), ("a", 1, '{"type": "en_route", "at": "2026-01-05T08:15:00"}'),
        ("a", 1, '{"type": "en_route", "at": "2026-01-05T08:15:00"}'), ("c", 1, '{"type": " Done ", "at": "2026-01-06T08:15:01", "x": [1]}'),
        ("d", 2, '{"type": "call", "at": "2026-02-28T23:59:59"}'), ("e", None, '{"type": "call", "at": "2026-02-28T23:59:59"}'),
        ("f", 2, '{"type": 5, "at": "2026-02-28T23:59:59"}'), ("g", 2, '{"Type": "call", "at": "2026-02-28T23:59:59"}'),
        ("h", 2, '{"type": "call", "at": "2026-02-30T23:59:59"}'), ("i", 2, '{"type": "call", "at": "2026-02-28 23:59:59"}'),
        ("j", 2, '{"type": "call", "at": "2026-02-28T23:59:59Z"}'), ("k", 2, None), ("l", 2, '["type", "at"]'), ("m", 2, '{"type": "call"'),
    ]
    found = sorted((r["incident_id"], r["step_number"], r["event_id"], r["previous_type"], r["seconds_since_previous"]) for r in incident_event_timeline(spark.createDataFrame(rows, INCIDENT_EVENTS)).collect())
    assert found == [(1, 1, "a", None, None), (1, 2, "b", "en_route", 0), (1, 3, "c", "on_scene", 86401), (2, 1, "d", None, None)]


def test_percentiles_of_a_range_are_within_one_percent_of_rank(spark):
    rng = random.Random(3)
    start = datetime.date(2026, 1, 1)
    rows = [(start + datetime.timedelta(days=rng.randrange(90)), "Fall", int(rng.gammavariate(2, 4000))) for _ in range(60_000)]
    facts = spark.createDataFrame(rows, "event_date date, incident_type string, response_duration_minutes int").repartition(7)
    ranges = [(start, start + datetime.timedelta(days=89)), (start + datetime.timedelta(days=3),) * 2, (start, start + datetime.timedelta(days=40)), (datetime.date(2025, 1, 1),) * 2]
    sketches = percentile_store.daily_response_sketches(facts)
    found = {(r["first_date"], r["last_date"]): r for r in percentile_store.range_response_percentiles(sketches, percentile_store.date_ranges(spark, ranges)).collect()}
    assert set(found) == set(ranges[:3])
    for (first, last), r in found.items():
        values = [v for d, _, v in rows if first <= d <= last]
        assert r["incident_count"] == len(values)
        for p, value in ((0.5, r["p50_response_min"]), (0.9, r["p90_response_min"])):
            assert value in values
            assert sum(v < value for v in values) <= (p + 0.01) * len(values) and sum(v <= value for v in values) >= (p - 0.01) * len(values)


def test_any_single_filter_skips_most_files_of_the_grid(spark, scratch):
    rng = random.Random(4)
    rows = [(k, datetime.date(2026, 1, 1) + datetime.timedelta(days=rng.randrange(60)), rng.choice([None, *(f"H{h}" for h in range(40))]), f"t{rng.randrange(9)}") for k in range(4000)]
    table = spark.createDataFrame(rows + rows[:3], "id long, event_date date, hospital_id string, incident_type string")
    by = ["event_date", "hospital_id", "incident_type"]
    layout.write_grid(table, f"{scratch}/grid", by)
    stored = spark.read.parquet(f"{scratch}/grid")
    assert sorted(map(str, stored.select(table.columns).collect())) == sorted(map(str, table.collect()))
    report = layout.files_left_by_value(spark, f"{scratch}/grid", by).collect()
    for k, column in enumerate(by, 1):
        own = [r for r in report if r["column_name"] == column]
        assert sum(r["matching_rows"] for r in own) == sum(r[k] is not None for r in rows + rows[:3])
        assert sum(r["files_left"] / r["files_total"] for r in own) / len(own) <= 0.5
    files = stored.where("hospital_id = 'H7'").select("_metadata.file_path").distinct().count()
    assert files <= next(r["files_left"] for r in report if r["column_value"] == "H7")


def test_a_published_table_moves_without_being_dropped(spark, scratch):
    for k in range(2):
        path = f"{scratch}/v{k}"
        write_parquet(spark.createDataFrame([(k, Decimal("1.50"))], "id int, cost decimal(12,2)"), path)
        publish(spark, "mart", "moved", path, spark.read.parquet(path).schema)
        spark.sql("ALTER TABLE mart.moved SET TBLPROPERTIES ('owner_team' = 'a')") if not k else None
        assert [r["id"] for r in spark.table("mart.moved").collect()] == [k]
    assert spark.sql("SHOW TBLPROPERTIES mart.moved ('owner_team')").first()["value"] == "a"

import datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from ambulytics.plans import dashboard, reports
from ambulytics.plans.load import LoadRejected, build_star_schema, run_daily_kpis
from ambulytics.plans.star import StarModel, star_rows
from sample import NAMES, SAMPLE, incident_row, sample_hospitals, sample_incidents


@pytest.fixture
def model(spark):
    return StarModel(sample_incidents(spark), sample_hospitals(spark))


def test_dim_date_keeps_only_observed_dates(model):
    rows = model.dim_date.orderBy("date_key").collect()
    assert [r.date_key for r in rows] == [20260105 + i for i in range(7)]
    assert rows[0].day_of_week == "Monday" and rows[-1].day_of_week == "Sunday"
    assert {r.month_name for r in rows} == {"January"} and {r.quarter_number for r in rows} == {1}


def test_dim_incident_type_keys_and_truncated_median(model):
    rows = [tuple(r) for r in model.dim_incident_type.orderBy("incident_type_key").collect()]
    assert rows == [(1, "Cardiac Arrest", 5), (2, "Respiratory", 2), (3, "Stroke", 5), (4, "Trauma", 4)]


def test_fact_rows_match_hand_worked_table(model):
    fact = model.fact().orderBy("response_key").collect()
    assert [r.response_key for r in fact] == list(range(1, 11))
    assert [r.incident_id for r in fact] == [s[0] for s in SAMPLE]
    shifts = [r.shift_key for r in fact]
    assert shifts == [2, 2, 2, 2, 2, 2, 3, 3, 3, 3]
    assert [r.response_duration_minutes for r in fact] == [s[7] for s in SAMPLE]
    assert [r.is_breach_sla for r in fact] == [s[7] > 40 for s in SAMPLE]
    assert fact[0].metadata_json == '{"language":"en","source":"911"}'


def test_numbered_star_equals_natural_key_star(model):
    keyed = star_rows(model.fact(), model.dim_date, model.dim_hospital, model.dim_incident_type)
    cols = model.star().columns
    a = sorted(tuple(r) for r in keyed.select(*cols).collect())
    b = sorted(tuple(r) for r in model.star().collect())
    assert a == b


def test_top_triage_delays(model):
    rows = reports.top_triage_delays(model.totals("incident_type")).collect()
    got = {(r.hospital_name, r.incident_type): (r.avg_triage_minutes, r.triage_rank) for r in rows}
    assert got[(NAMES["H001"], "Trauma")] == (10.0, 1)
    assert got[(NAMES["H001"], "Cardiac Arrest")] == (6.5, 2)
    assert got[(NAMES["H001"], "Stroke")] == (4.0, 3)
    assert got[(NAMES["H002"], "Respiratory")] == (11.0, 1)
    assert got[(NAMES["H003"], "Respiratory")] == (12.0, 1)
    assert len(rows) == 9


def test_top_triage_ties_share_ranks(spark):
    extra = [
        incident_row(2000 + i, 12, 9, "H002", t, 3, m, 30, 100, "911")
        for i, (t, m) in enumerate([("A", 9), ("B", 9), ("C", 8), ("D", 7), ("E", 6)])
    ]
    hosp = sample_hospitals(spark)
    model = StarModel(sample_incidents(spark, extra).where(F.col("incident_id") >= 2000), hosp)
    rows = reports.top_triage_delays(model.totals("incident_type")).collect()
    assert sorted((r.incident_type, r.triage_rank) for r in rows) == [("A", 1), ("B", 1), ("C", 2), ("D", 3)]


def test_response_percentiles(model):
    rows = {r.incident_type: (r.p50_response_min, r.p90_response_min, r.avg_response_min) for r in reports.response_percentiles(model.valid).collect()}
    assert rows["Trauma"][:2] == (46.0, pytest.approx(51.6))
    assert rows["Trauma"][2] == pytest.approx(48.3333, abs=1e-4)
    assert rows["Cardiac Arrest"] == (36.0, pytest.approx(42.4), 38.0)
    assert rows["Respiratory"] == (33.0, pytest.approx(35.4), 33.0)
    assert rows["Stroke"] == (34.0, 34.0, 34.0)


HOSPITAL_DAYS = {
    # (hospital, day): (count, breaches, rolling mean, previous, delta)
    ("H001", 5): (2, 0, 0.0, None, 2),
    ("H001", 7): (1, 1, 1 / 2, 2, -1),
    ("H001", 10): (1, 1, 2 / 3, 1, 0),
    ("H002", 5): (1, 1, 1.0, None, 1),
    ("H002", 6): (1, 0, 1 / 2, 1, 0),
    ("H002", 9): (1, 0, 1 / 3, 1, 0),
    ("H003", 6): (1, 0, 0.0, None, 1),
    ("H003", 8): (1, 0, 0.0, 1, 0),
    ("H003", 11): (1, 1, 1 / 3, 1, 0),
}
NAME_TO_ID = {v: k for k, v in NAMES.items()}


def test_rolling_breaches_and_delta(model):
    rolling = {(NAME_TO_ID[r.hospital_name], r.full_date.day): r for r in reports.rolling_sla_breaches(model.totals("full_date")).collect()}
    delta = {(NAME_TO_ID[r.hospital_name], r.full_date.day): r for r in reports.daily_incident_delta(model.totals("full_date")).collect()}
    assert set(rolling) == set(HOSPITAL_DAYS) == set(delta)
    for key, (count, breaches, mean, prev, change) in HOSPITAL_DAYS.items():
        assert rolling[key].daily_breach_count == breaches
        assert rolling[key].rolling_7d_avg_breach == pytest.approx(mean)
        assert delta[key].incident_count == count
        assert delta[key].prev_day_incident_count == prev
        assert delta[key].delta_vs_prev_day == change


def test_rolling_frame_counts_rows_across_gaps(spark):
    # Eight dates with gaps: the frame is the current and six previous observed rows.
    days = [1, 3, 4, 8, 9, 15, 20, 28]
    rows = [incident_row(3000 + i, d, 9, "H001", "Fall", 2, 5, 50 if i == 0 else 30, 100, "911") for i, d in enumerate(days)]
    model = StarModel(sample_incidents(spark, rows).where(F.col("incident_id") >= 3000), sample_hospitals(spark))
    out = reports.rolling_sla_breaches(model.totals("full_date")).orderBy("full_date").collect()
    means = [r.rolling_7d_avg_breach for r in out]
    assert means[6] == pytest.approx(1 / 7)
    assert means[7] == 0.0
    prev = [r.prev_day_incident_count for r in reports.daily_incident_delta(model.totals("full_date")).collect()]
    assert prev == [None] + [1] * 7


def test_dashboard_figures(model):
    detail, totals = model.detail(), model.totals("incident_type")
    head = dashboard.headline_kpis(dashboard.filter_detail(totals)).first()
    assert tuple(head) == (10, 39.3, 7.7, 40.0)
    costs = {r.hospital_name: (r.total_cost, r.incidents) for r in dashboard.cost_by_hospital(totals).collect()}
    assert costs == {NAMES["H001"]: (Decimal("26400.00"), 4), NAMES["H002"]: (Decimal("16100.00"), 3), NAMES["H003"]: (Decimal("14300.00"), 3)}
    none = dashboard.filter_detail(totals, [NAMES["H001"]], ["Respiratory"])
    assert tuple(dashboard.headline_kpis(none).first()) == (0, None, None, None)
    assert dashboard.filter_detail(detail, [], []).count() == 10
    assert dashboard.filter_detail(detail, ["nobody"], []).count() == 0
    options = [tuple(r) for r in dashboard.filter_options(detail).collect()]
    assert options[:3] == [("hospital_name", NAMES["H002"]), ("hospital_name", NAMES["H001"]), ("hospital_name", NAMES["H003"])]
    assert len(options) == 7
    assert dashboard.filter_options(totals).collect() == dashboard.filter_options(detail).collect()
    records = dashboard.detail_records(detail).collect()
    assert [r.full_date.day for r in records][:1] == [11] and len(records) == 10


def test_unknown_hospital_kept_in_fact_dropped_from_star(spark):
    extra = [incident_row(4000, 12, 9, "H999", "Trauma", 4, 9, 41, 700, "911")]
    model = StarModel(sample_incidents(spark, extra), sample_hospitals(spark))
    fact = model.fact().where("incident_id = 4000").first()
    assert fact.hospital_key is None and fact.is_breach_sla is True
    assert model.star().count() == 10
    p = {r.incident_type: r for r in reports.response_percentiles(model.valid).collect()}
    assert p["Trauma"].p50_response_min == 46.0  # durations 46, 53, 46, 41


def test_build_star_schema_writes_and_kpis(spark, scratch):
    bad = [incident_row(5000, 12, 9, "H001", "Fall", 2, 5, 30, 100, "911")[:1] + ("bad",) + incident_row(5000, 12, 9, "H001", "Fall", 2, 5, 30, 100, "911")[2:]]
    incidents = sample_incidents(spark, bad)
    hospitals = sample_hospitals(spark)
    staff = spark.createDataFrame([("S1", "H001", "Ann", "Nurse", "ER", "Night", 1)], "staff_id string, hospital_id string, staff_name string, role string, department string, shift string, active_flag int")
    with pytest.raises(LoadRejected):
        build_star_schema(spark, incidents, hospitals, staff, scratch + "/strict", database="t_strict")
    import os
    assert not os.path.exists(scratch + "/strict")
    result = build_star_schema(spark, incidents, hospitals, staff, scratch + "/lenient", database="t_star", strict=False)
    assert (result.fact_rows, result.dim_date_rows, result.dim_hospital_rows, result.dim_incident_type_rows, result.rejected_rows) == (10, 7, 3, 4, 1)
    assert spark.table("t_star.stg_staff").count() == 1
    again = build_star_schema(spark, incidents, hospitals, staff, scratch + "/lenient", database="t_star", strict=False)
    assert again.fact_rows == 10 and spark.table("t_star.fact_emergency_response").count() == 10
    kpis = run_daily_kpis(spark, scratch + "/lenient", scratch + "/daily_kpis")
    rows = {(r.hospital_name, r.event_date.day): r for r in kpis.collect()}
    assert len(rows) == 9
    h1 = rows[(NAMES["H001"], 5)]
    assert (h1.incident_count, h1.sla_breach_count, h1.total_cost_usd, h1.sla_breach_rate, h1.cost_rank_in_city) == (2, 0, Decimal("11800.00"), 0.0, 1)
    assert rows[(NAMES["H001"], 7)].cost_rank_in_city == 3
    assert rows[(NAMES["H003"], 11)].sla_breach_rate == 1.0


def test_kpi_rank_ties_and_null_ids(spark):
    fact = spark.createDataFrame(
        [
            (1, 20260105, 1, 30, 5, False, Decimal("100.00")),
            (2, 20260105, 2, 30, 5, True, Decimal("100.00")),
            (None, 20260106, 3, 30, 5, True, Decimal("50.00")),
        ],
        "incident_id long, date_key int, hospital_key int, response_duration_minutes int, triage_minutes int, is_breach_sla boolean, cost_usd decimal(12,2)",
    )
    dim = spark.createDataFrame([(1, "A", "X"), (2, "B", "X"), (3, "C", "Y")], "hospital_key int, hospital_name string, city string")
    rows = {r.hospital_key: r for r in reports.daily_hospital_kpis(fact, dim).collect()}
    assert rows[1].cost_rank_in_city == rows[2].cost_rank_in_city == 1
    assert rows[3].incident_count == 0 and rows[3].sla_breach_rate is None
    assert rows[3].event_date == datetime.date(2026, 1, 6)


def test_each_field_is_parsed_once_and_incidents_are_read_once(spark, scratch):
    sample_incidents(spark).write.parquet(scratch + "/i")
    model = StarModel(spark.read.parquet(scratch + "/i"), sample_hospitals(spark))
    plan = model.star()._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Relation [") == 1
    filters = [line for line in plan.splitlines() if line.lstrip(" :+-").startswith("Filter")]
    assert not any("parse_json" in line or "to_timestamp" in line or "gettimestamp" in line for line in filters)


def test_totals_merge_namesakes_keep_null_names_and_drop_unknown_hospitals(spark):
    hospitals = [("H001", "Mercy", "A", "CA", "West", 1, 1), ("H002", "Mercy", "B", "CA", "West", 1, 1), ("H003", None, "C", "CA", "West", 1, 1)]
    unknown = [incident_row(4000, 5, 9, "H999", "Trauma", 4, 9, 41, 700, "911")]
    model = StarModel(sample_incidents(spark, unknown), sample_hospitals(spark, hospitals))
    costs = {r.hospital_name: (r.total_cost, r.incidents) for r in dashboard.cost_by_hospital(model.totals()).collect()}
    assert costs == {"Mercy": (Decimal("42500.00"), 7), None: (Decimal("14300.00"), 3)}
    triage = {(r.hospital_name, r.incident_type): r.avg_triage_minutes for r in reports.top_triage_delays(model.totals("incident_type"), 9).collect()}
    assert triage[("Mercy", "Cardiac Arrest")] == 6.0 and triage[("Mercy", "Trauma")] == 9.0
    assert triage[(None, "Respiratory")] == 12.0 and len(triage) == 7
    trend = {r.full_date.day: (r.incident_count, r.avg_response) for r in dashboard.daily_trend(model.totals("full_date")).collect()}
    assert trend[5] == (3, 116 / 3) and trend[6] == (2, 35.0)


def test_totals_are_summed_before_the_hospitals_are_joined(model):
    plan = model.totals("full_date")._jdf.queryExecution().optimizedPlan().toString()
    assert plan.index("Join") < plan.index("Aggregate")


def test_keys_are_looked_up_without_moving_the_incidents(spark):
    """Types are gathered from the incidents, yet Spark must not take them for as many."""
    rows = StarModel(sample_incidents(spark), sample_hospitals(spark), checkpoint=True).fact_rows
    assert "SortMergeJoin" not in rows._jdf.queryExecution().executedPlan().toString()

import datetime


from ambulytics.operators.quality import ColumnRule, column_violations, duplicate_keys, incident_rule_violations, orphan_keys
from ambulytics.plans import forecast, normalized
from ambulytics.plans.core import land_incident_events, land_raw_incidents
from ambulytics.plans.quality_summary import load_quality_summary
from ambulytics.plans.star import dim_hospital
from ambulytics.sources import schemas
from sample import incident_row, sample_hospitals


def bad_rows():
    # Made-up rows for the tests; the broken times and JSON are corrupted on purpose.
    good = incident_row(7000, 12, 9, "H001", "Fall", 2, 5, 30, 100, "911")
    r1 = list(good); r1[0] = 7001; r1[1] = "2026-02-30 01:00:00"; r1[13] = '{"a": 1, "a": 2}'
    r2 = list(good); r2[0] = 7002; r2[3] = None; r2[6] = None
    r3 = list(good); r3[0] = 7003; r3[13] = "source=911"
    return [good, tuple(r1), tuple(r2), tuple(r3), good]


def test_rule_violations_one_row_per_rule(spark):
    out = sorted(tuple(r) for r in incident_rule_violations(spark.createDataFrame(bad_rows(), schemas.INCIDENTS)).collect())
    assert out == [
        (7001, "incident_ts", "2026-02-30 01:00:00"),
        (7001, "metadata_json", '{"a": 1, "a": 2}'),
        (7002, "incident_type", None),
        (7002, "response_start_ts", None),
        (7003, "metadata_json", "source=911"),
    ]


def test_duplicates_orphans_and_summary(spark):
    incidents = spark.createDataFrame(bad_rows() + [incident_row(7004, 12, 9, "h001", "Fall", 2, 5, 30, 100, "911")], schemas.INCIDENTS)
    hospitals = sample_hospitals(spark)
    staff = spark.createDataFrame([("S1", "H001", None, "Nurse", None, None, 1), ("S2", "H404", None, "Nurse", None, None, 1), ("S3", None, None, "Nurse", None, None, 1)], schemas.STAFF)
    events = spark.createDataFrame([("E1", 7000, "{}"), ("E1", 7000, "{}"), ("E2", 999, "{}"), ("E3", None, "{}")], schemas.INCIDENT_EVENTS)
    dups = [tuple(r) for r in duplicate_keys(incidents, "incidents", "incident_id").collect()]
    assert dups == [("incidents", "incident_id", "7000", 2)]
    orphans = [tuple(r) for r in orphan_keys(incidents, "incidents", "hospital_id", hospitals, "hospitals", "hospital_id").collect()]
    assert orphans == [("incidents.hospital_id", "hospitals.hospital_id", "h001", 1)]
    summary = dict(tuple(r) for r in load_quality_summary(incidents, hospitals, staff, events).collect())
    assert summary == {
        "incident_ts": 1, "response_start_ts": 1, "response_end_ts": 0, "metadata_json": 2, "incident_type": 1,
        "duplicate_incident_id": 2, "duplicate_event_id": 2, "orphan_incident_hospital": 1,
        "orphan_staff_hospital": 1, "orphan_event_incident": 1, "total_incidents": 6,
    }


def test_column_rules_always_reported(spark):
    df = spark.createDataFrame([("H" * 11, None), ("H1", "ok")], "hospital_id string, hospital_name string")
    rules = [ColumnRule("t", "hospital_id", "max_length", 10), ColumnRule("t", "hospital_name", "not_null"), ColumnRule("t", "hospital_name", "max_length", 2)]
    assert [tuple(r) for r in column_violations({"t": df}, rules).collect()] == [
        ("t", "hospital_id", "max_length", 10, 1), ("t", "hospital_name", "not_null", None, 1), ("t", "hospital_name", "max_length", 2, 0),
    ]


def test_normalized_hierarchy_round_trip(spark):
    rows = [
        ("H1", "A", "Springfield", "IL", "Midwest", 1, 1),
        ("H2", "B", "Springfield", "MA", "Northeast", 1, 1),
        ("H3", "C", None, "MA", "Northeast", 1, 1),
        ("H4", "D", "Springfield", "IL", "Midwest", 1, 1),
    ]
    hospitals = spark.createDataFrame(rows, schemas.HOSPITALS)
    regions = normalized.dim_region(hospitals)
    states = normalized.dim_state(hospitals, regions)
    cities = normalized.dim_city(hospitals, states)
    assert [tuple(r) for r in cities.orderBy("city_key").collect()] == [(1, "Springfield", 1), (2, "Springfield", 2)]
    dim = dim_hospital(hospitals)
    norm = normalized.dim_hospital_norm(dim, cities, states)
    back = {r.hospital_id: (r.city, r.state, r.region) for r in normalized.hierarchy_check(norm, cities, states, regions).collect()}
    assert back == {"H1": ("Springfield", "IL", "Midwest"), "H2": ("Springfield", "MA", "Northeast"), "H3": (None, None, None), "H4": ("Springfield", "IL", "Midwest")}
    groups = spark.createDataFrame([("Trauma", "Injury"), ("Fall", "Injury"), ("Stroke", "Neuro")], schemas.INCIDENT_GROUPS)
    gdim = normalized.dim_incident_group(groups)
    types = spark.createDataFrame([(1, "Fall", 2), (2, "Stroke", 5), (3, "trauma", 4)], "incident_type_key int, incident_type string, severity_default int")
    mapped = {r.incident_type: r.incident_group_key for r in normalized.dim_incident_type_norm(types, groups, gdim).collect()}
    assert mapped == {"Fall": 1, "Stroke": 2, "trauma": None}


def test_landing_keeps_every_row(spark):
    incidents = spark.createDataFrame(bad_rows(), schemas.INCIDENTS)
    landed = land_raw_incidents(incidents, datetime.datetime(2026, 7, 1)).orderBy("incident_id").collect()
    assert len(landed) == 5
    by_id = {r.incident_id: r for r in landed}
    assert by_id[7001].incident_ts is None and by_id[7001].metadata is None
    assert by_id[7002].response_start_ts is None and by_id[7002].incident_type is None
    assert landed[0].metadata == '{"language":"en","source":"911"}'
    events = spark.createDataFrame([("E1", 1, '{"a": 1}'), ("E2", 2, ""), ("E3", 3, '{"a": 1, "A": 2}'), ("E4", 4, None), ("E5", 5, '{"x": [1, {"y": 1, "y": 2}]}')], schemas.INCIDENT_EVENTS)
    payloads = [r.payload for r in land_incident_events(events, datetime.datetime(2026, 7, 1)).orderBy("event_id").collect()]
    assert payloads == ['{"a":1}', None, '{"A":2,"a":1}', None, None]


def test_forecast_recovers_weekly_pattern_and_beats_flat_mean(spark):
    start = datetime.date(2026, 1, 5)  # a Monday
    pattern = [10, 12, 8, 9, 11, 3, 2]
    rows = [("A", start + datetime.timedelta(days=d), pattern[d % 7]) for d in range(84)]
    daily = spark.createDataFrame(rows, "hospital_id string, full_date date, incidents long")
    fc = forecast.fit_and_forecast(daily, horizon_days=7, smoothing=0.0).orderBy("forecast_date").collect()
    assert [round(r.predicted_incidents, 6) for r in fc] == [float(p) for p in pattern]
    score = forecast.backtest(daily, holdout_days=14, smoothing=0.0).first()
    assert score.model_mae < 1e-9 < score.baseline_mae


def test_daily_counts_fill_quiet_days_up_to_the_last_date_of_all(spark):
    rows = [("A", 1, 1), ("A", 4, 2), ("B", 2, 3), ("B", 6, 1)]
    totals = spark.createDataFrame([(h, datetime.date(2026, 1, d), n) for h, d, n in rows], "hospital_id string, full_date date, incidents long")
    got = {h: [] for h in "AB"}
    for r in forecast.daily_counts(totals).orderBy("full_date").collect():
        got[r.hospital_id].append((r.full_date.day, r.incidents))
    assert got == {"A": [(1, 1), (2, 0), (3, 0), (4, 2), (5, 0), (6, 0)], "B": [(2, 3), (3, 0), (4, 0), (5, 0), (6, 1)]}


def test_a_hospital_quiet_for_a_month_gets_a_lower_forecast_for_days_to_come(spark):
    start = datetime.date(2026, 1, 1)
    rows = [(h, start + datetime.timedelta(days=d), 5) for h, days in (("busy", 60), ("quiet", 32)) for d in range(days)]
    totals = spark.createDataFrame(rows, "hospital_id string, full_date date, incidents long")
    found = forecast.fit_and_forecast(forecast.daily_counts(totals)).collect()
    assert {r.forecast_date for r in found} == {start + datetime.timedelta(days=60 + d) for d in range(14)}
    assert {(r.hospital_id, r.level) for r in found} == {("busy", 5.0), ("quiet", 0.0)}

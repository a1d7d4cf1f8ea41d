import datetime

from test_streaming import append, event

from ambulytics.plans import jobs
from ambulytics.streaming.alerts import breach_alerts, raise_alerts
from ambulytics.streaming.kpis import read_event_stream
from ambulytics.streaming.loading import LOADED_COLUMNS, load_incident_stream

# Made up for the tests: the second is delivered three times, three can't be used.
EVENTS = [
    event(1, "2026-07-01 10:00:00", minutes=41),
    event(2, "2026-7-1 9:05:00", hospital=None, itype=" fall ", minutes=None),
    event(3, "2026-07-02 00:00:00", minutes=40),
    event(4, "yesterday"),
    event(5, "2026-07-02 00:00:01", itype=None),
    event(6, None, itype=None),
]
DELIVERIES = [
    [EVENTS, [EVENTS[1]], [EVENTS[1], EVENTS[3]]],
    [[EVENTS[5], EVENTS[1], EVENTS[1]], [EVENTS[3], EVENTS[2]], [EVENTS[4], EVENTS[0], EVENTS[1], EVENTS[5]]],
]


def load(spark, source, table, checkpoint):
    load_incident_stream(read_event_stream(spark, source), table, f"{table}_rejected", checkpoint, available_now=True).awaitTermination()
    spark.catalog.refreshTable(table)
    return sorted(map(tuple, spark.table(table).select(*LOADED_COLUMNS).collect()))


def test_stored_incidents_do_not_depend_on_order_batches_or_restarts(spark, scratch):
    results = []
    for k, batches in enumerate(DELIVERIES):
        source, checkpoint, table = f"{scratch}/in{k}", f"{scratch}/ck{k}", f"core.loaded_{k}"
        for batch in batches:
            append(spark, source, batch)
            results.append(load(spark, source, table, checkpoint))
        # A lost checkpoint delivers everything again.
        assert load(spark, source, table, f"{checkpoint}-new") == results[-1]
        rejected = {(r["incident_id"], r["broken_rule"]) for r in spark.table(f"{table}_rejected").collect()}
        assert rejected == {(4, "incident_ts"), (5, "incident_type"), (6, "incident_ts"), (6, "incident_type")}
        assert spark.table(f"{table}_rejected").count() == 4
    assert results[2] == results[5]
    assert [(r[0], r[1], r[3], r[4], r[10]) for r in results[2]] == [
        (1, datetime.datetime(2026, 7, 1, 10), "H1", "Fall", True),
        (2, datetime.datetime(2026, 7, 1, 9, 5), None, " fall ", None),
        (3, datetime.datetime(2026, 7, 2), "H1", "Fall", False),
    ]


def test_an_alert_is_raised_with_the_third_breach_and_once(spark, scratch):
    source, table = f"{scratch}/in", "mart.prompt_alerts"
    steps = [([(0, 50), (1, 50)], 0), ([(2, 10)], 0), ([(3, 50), (3, 50)], 3), ([(4, 55)], 3)]
    for step, (late, expected) in enumerate(steps):
        append(spark, source, [event(k, f"2026-07-01 10:{15 + k}:00", minutes=m) for k, m in late])
        alerts = breach_alerts(read_event_stream(spark, source))
        raise_alerts(alerts, table, f"{scratch}/ck", available_now=True).awaitTermination()
        found = []
        if spark.catalog.tableExists(table):
            spark.catalog.refreshTable(table)
            found = spark.table(table).collect()
        # 10:15 lies in the hours from 9:30, 9:45, 10:00 and 10:15, of which all hold every event here.
        assert len(found) == (4 if expected else 0), step
        assert all((r["incident_count"], r["breach_count"]) == (4, 3) for r in found)


def record_in_two_files(spark, root, first, second):
    for rows in (first, second):
        append(spark, f"{root}/stream_events.parquet", rows)


def test_alerts_are_raised_from_a_feed_of_several_files(spark, scratch):
    breaches = [event(k, f"2026-07-01 10:{15 + k}:00", minutes=50) for k in range(3)]
    record_in_two_files(spark, scratch, breaches[:1], breaches[1:])
    assert [r["breach_count"] for r in jobs.sla_breach_alerts_job(spark, scratch).collect()] == [3] * 4


def test_incidents_are_loaded_from_a_feed_of_several_files(spark, scratch):
    record_in_two_files(spark, scratch, EVENTS[:2], EVENTS[1:])
    assert sorted(r["incident_id"] for r in jobs.stream_incident_load_job(spark, scratch).collect()) == [1, 2, 3]


def test_windows_are_counted_over_a_feed_of_several_files(spark, scratch):
    times = ["2026-07-01 10:01:00", "2026-07-01 10:14:59", "2026-07-01 12:00:00"]
    events = [event(k, t) for k, t in enumerate(times)]
    record_in_two_files(spark, scratch, events[:1], events[1:])
    assert [(r["window_start"].hour, r["incident_count"]) for r in jobs.stream_window_kpis_job(spark, scratch).collect()] == [(10, 2)]

import datetime

import pandas as pd

from ambulytics.sources.schemas import STREAM_EVENTS
from ambulytics.streaming.alerts import breach_alerts
from ambulytics.streaming.kpis import read_event_stream, run_available, windowed_kpis

COLUMNS = [f.name for f in STREAM_EVENTS.fields]


def event(i, ts, hospital="H1", itype="Fall", minutes=30, triage=5, cost=10.0):
    return (i, ts, hospital, itype, 3, 1, minutes, triage, cost)


def append(spark, folder, rows):
    spark.createDataFrame(rows, STREAM_EVENTS).coalesce(1).write.mode("append").parquet(folder)


def emitted(spark, out):
    try:
        return sorted((r.window_start.strftime("%H:%M"), r.incident_count) for r in spark.read.parquet(out).collect())
    except Exception:
        return []


def test_lateness_and_restart_sequence(spark, scratch):
    src, out, ck = scratch + "/in", scratch + "/out", scratch + "/ck"
    runs = [
        (["2026-07-01 10:01:00", "2026-07-01 10:24:59"], []),
        (["2026-07-01 10:02:00"], []),
        (["2026-07-01 10:25:00"], [("10:00", 2)]),
        (["2026-07-01 10:03:00", "2026-07-01 10:15:00"], [("10:00", 2)]),
        (["2026-07-01 11:00:00"], [("10:00", 2), ("10:15", 3)]),
    ]
    n = 0
    for times, expected in runs:
        append(spark, src, [event(n + k, t) for k, t in enumerate(times)])
        n += len(times)
        # Every run is a restart from the same checkpoint.
        run_available(windowed_kpis(read_event_stream(spark, src)), out, ck)
        assert emitted(spark, out) == expected


def test_unparseable_times_join_no_window(spark, scratch):
    src, out, ck = scratch + "/in", scratch + "/out", scratch + "/ck"
    append(spark, src, [event(1, "2026-07-01 10:01:00"), event(2, "bad"), event(3, None), event(4, "2026-07-01 12:00:00")])
    run_available(windowed_kpis(read_event_stream(spark, src)), out, ck)
    rows = spark.read.parquet(out).collect()
    assert [(r.window_start, r.incident_count) for r in rows] == [(datetime.datetime(2026, 7, 1, 10, 0), 1)]


def test_breach_alerts_match_brute_force(spark, scratch):
    base = datetime.datetime(2026, 7, 1, 8, 0)
    rows = [event(i, (base + datetime.timedelta(minutes=7 * i)).strftime("%Y-%m-%d %H:%M:%S"), hospital="H1", minutes=45 if i % 2 else 20) for i in range(30)]
    src, out, ck = scratch + "/in", scratch + "/out", scratch + "/ck"
    append(spark, src, rows + rows[3:20:4])  # some events are delivered again
    run_available(breach_alerts(read_event_stream(spark, src), min_breaches=3), out, ck)
    got = sorted((r.window_start, r.breach_count, r.incident_count) for r in spark.read.parquet(out).collect())
    df = pd.DataFrame([(datetime.datetime.strptime(r[1], "%Y-%m-%d %H:%M:%S"), r[6] > 40) for r in rows], columns=["ts", "breach"])
    watermark = df.ts.max() - datetime.timedelta(minutes=10)
    expected = []
    start = (df.ts.min() - datetime.timedelta(minutes=45)).replace(minute=0)
    while start + datetime.timedelta(hours=1) <= watermark:
        inside = df[(df.ts >= start) & (df.ts < start + datetime.timedelta(hours=1))]
        if len(inside) and inside.breach.sum() >= 3:
            expected.append((start.to_pydatetime() if hasattr(start, "to_pydatetime") else start, int(inside.breach.sum()), len(inside)))
        start += datetime.timedelta(minutes=15)
    assert got == expected

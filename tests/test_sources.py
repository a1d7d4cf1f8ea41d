import datetime
import os

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql.utils import IllegalArgumentException

from ambulytics.plans.normalized import HierarchyMismatch, verify_hierarchy
from ambulytics.sources.feeds import read_hospitals_csv, read_incidents_csv
from ambulytics.streaming.kpis import read_event_stream, run_available, windowed_kpis

INCIDENT_HEADER = (
    "incident_id,incident_ts,hospital_id,incident_type,severity,patient_count,response_start_ts,"
    "response_end_ts,triage_minutes,ambulance_eta_minutes,city,state,cost_usd,metadata_json"
)


def write(path, text):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w") as f:
        f.write(text)


def test_incident_csv_with_escaped_json(spark, scratch):
    # Made-up rows in the delivered CSV layout: the JSON field escapes its quotes with a backslash.
    write(
        scratch + "/in/incidents.csv",
        INCIDENT_HEADER + "\n"
        '1001,2026-01-05 08:15:00,H001,Cardiac Arrest,5,2,2026-01-05 08:17:00,2026-01-05 08:53:00,6,4,Sacramento,CA,4500.00,"{\\"source\\": \\"911\\", \\"language\\": \\"en\\"}"\n'
        "1002,2026-01-05 09:15:00,H002,Trauma,,1,,2026-01-05 10:01:00,8,,NA,CA,,\n",
    )
    rows = read_incidents_csv(spark, scratch + "/in/incidents.csv").orderBy("incident_id").collect()
    assert rows[0].metadata_json == '{"source": "911", "language": "en"}'
    assert rows[0].cost_usd is not None and float(rows[0].cost_usd) == 4500.0
    assert rows[1].severity is None and rows[1].response_start_ts is None
    assert rows[1].city == "NA"  # only empty fields are missing
    assert rows[1].cost_usd is None and rows[1].metadata_json is None


def test_malformed_typed_field_fails_the_read(spark, scratch):
    write(scratch + "/bad/incidents.csv", INCIDENT_HEADER + "\n1003,2026-01-05 09:15:00,H002,Trauma,high,1,,,8,,X,CA,,\n")
    with pytest.raises(Exception):
        read_incidents_csv(spark, scratch + "/bad/incidents.csv").collect()


def test_csv_header_must_match(spark, scratch):
    write(scratch + "/h/hospitals.csv", "hospital_name,hospital_id,city,state,region,beds,trauma_level\nA,H1,X,CA,West,1,1\n")
    with pytest.raises((AnalysisException, IllegalArgumentException, Exception)):
        read_hospitals_csv(spark, scratch + "/h/hospitals.csv").collect()


def test_csv_event_stream(spark, scratch):
    header = "incident_id,incident_ts,hospital_id,incident_type,severity,patient_count,response_duration_minutes,triage_minutes,cost_usd\n"
    write(scratch + "/events/a.csv", header + "1,2026-07-01 10:01:00,H1,Fall,3,1,30,5,10.5\n2,2026-07-01 10:40:00,H1,Fall,3,1,50,7,1.5\n")
    run_available(windowed_kpis(read_event_stream(spark, scratch + "/events", fmt="csv")), scratch + "/out", scratch + "/ck")
    rows = spark.read.parquet(scratch + "/out").collect()
    assert [(r.window_start, r.incident_count, r.total_cost_usd) for r in rows] == [(datetime.datetime(2026, 7, 1, 10, 0), 1, 10.5)]


def test_hierarchy_check_detects_a_lost_location(spark):
    dim = spark.createDataFrame([(1, "H1", "X", "CA", "West"), (2, "H2", None, "CA", "West")], "hospital_key int, hospital_id string, city string, state string, region string")
    good = spark.createDataFrame([(1, "H1", "X", "CA", "West"), (2, "H2", None, None, None)], "hospital_key int, hospital_id string, city string, state string, region string")
    assert verify_hierarchy(good, dim).count() == 2
    bad = spark.createDataFrame([(1, "H1", "X", "NV", "West"), (2, "H2", None, None, None)], "hospital_key int, hospital_id string, city string, state string, region string")
    with pytest.raises(HierarchyMismatch):
        verify_hierarchy(bad, dim)


def test_json_event_lines_land_like_the_feed(spark, scratch):
    from ambulytics.plans.core import land_incident_events
    from ambulytics.sources.feeds import read_json_event_lines

    # Made-up event lines; the third is truncated on purpose.
    write(
        scratch + "/events/day1.jsonl",
        '{"event_id": "E1", "incident_id": 1001, "type": "dispatched", "unit": "M-1"}\n'
        '{"event_id": "E2", "incident_id": "x", "type": "closed"}\n'
        '{"event_id": "E3", "incident_id": 1003, "type": "on_sc\n',
    )
    rows = land_incident_events(read_json_event_lines(spark, scratch + "/events"), datetime.datetime(2026, 7, 1)).orderBy("event_id").collect()
    assert [(r.event_id, r.incident_id) for r in rows] == [(None, None), ("E1", 1001), ("E2", None)]
    by_id = {r.event_id: r.payload for r in rows}
    assert by_id["E1"] == '{"event_id":"E1","incident_id":1001,"type":"dispatched","unit":"M-1"}'
    assert by_id[None] is None

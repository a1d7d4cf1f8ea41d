"""A small hand-checked feed: ten incidents at three hospitals over seven January days.

The rows are made up for the tests. Expected results were worked out by hand.
"""

from __future__ import annotations

import datetime
from decimal import Decimal

from pyspark.sql import SparkSession

from ambulytics.sources import schemas

# (incident_id, day, hour, hospital, type, severity, triage, duration minutes, cost, source)
SAMPLE = [
    (1001, 5, 9, "H001", "Cardiac Arrest", 5, 6, 36, 4500, "911"),
    (1002, 5, 10, "H002", "Trauma", 4, 8, 46, 6200, "walk-in"),
    (1003, 5, 11, "H001", "Stroke", 5, 4, 34, 7300, "911"),
    (1004, 6, 9, "H003", "Respiratory", 3, 12, 36, 2600, "clinic"),
    (1005, 6, 12, "H002", "Cardiac Arrest", 5, 5, 34, 8100, "911"),
    (1006, 7, 14, "H001", "Trauma", 4, 10, 53, 5400, "walk-in"),
    (1007, 8, 17, "H003", "Stroke", 5, 5, 34, 6700, "911"),
    (1008, 9, 18, "H002", "Respiratory", 2, 11, 30, 1800, "clinic"),
    (1009, 10, 19, "H001", "Cardiac Arrest", 5, 7, 44, 9200, "911"),
    (1010, 11, 20, "H003", "Trauma", 4, 9, 46, 5000, "walk-in"),
]

HOSPITALS = [
    ("H001", "Mercy General", "Sacramento", "CA", "West", 350, 1),
    ("H002", "Bay Medical", "Oakland", "CA", "West", 280, 2),
    ("H003", "Valley Regional", "Fresno", "CA", "West", 220, 2),
]

NAMES = {h[0]: h[1] for h in HOSPITALS}
CITIES = {h[0]: h[2] for h in HOSPITALS}


def fmt(ts: datetime.datetime) -> str:
    return ts.strftime("%Y-%m-%d %H:%M:%S")


def incident_row(iid, day, hour, hosp, itype, sev, triage, minutes, cost, source, language="en"):
    ts = datetime.datetime(2026, 1, day, hour, 15, 0)
    start = ts + datetime.timedelta(minutes=2)
    end = start + datetime.timedelta(minutes=minutes)
    meta = f'{{"source": "{source}", "language": "{language}"}}'
    return (
        iid, fmt(ts), hosp, itype, sev, 1, fmt(start), fmt(end), triage, 5,
        CITIES.get(hosp, "Elsewhere"), "CA", Decimal(cost).quantize(Decimal("0.01")), meta,
    )


def sample_incidents(spark: SparkSession, extra=()):
    rows = [incident_row(*r) for r in SAMPLE] + list(extra)
    return spark.createDataFrame(rows, schemas.INCIDENTS)


def sample_hospitals(spark: SparkSession, rows=HOSPITALS):
    return spark.createDataFrame(list(rows), schemas.HOSPITALS)

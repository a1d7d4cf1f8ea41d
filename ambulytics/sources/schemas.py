"""Explicit schemas of the raw feeds and of the modelled tables."""

from __future__ import annotations

from pyspark.sql import types as T

INCIDENTS = T.StructType(
    [
        T.StructField("incident_id", T.LongType()),
        T.StructField("incident_ts", T.StringType()),
        T.StructField("hospital_id", T.StringType()),
        T.StructField("incident_type", T.StringType()),
        T.StructField("severity", T.IntegerType()),
        T.StructField("patient_count", T.IntegerType()),
        T.StructField("response_start_ts", T.StringType()),
        T.StructField("response_end_ts", T.StringType()),
        T.StructField("triage_minutes", T.IntegerType()),
        T.StructField("ambulance_eta_minutes", T.IntegerType()),
        T.StructField("city", T.StringType()),
        T.StructField("state", T.StringType()),
        T.StructField("cost_usd", T.DecimalType(12, 2)),
        T.StructField("metadata_json", T.StringType()),
    ]
)

HOSPITALS = T.StructType(
    [
        T.StructField("hospital_id", T.StringType()),
        T.StructField("hospital_name", T.StringType()),
        T.StructField("city", T.StringType()),
        T.StructField("state", T.StringType()),
        T.StructField("region", T.StringType()),
        T.StructField("beds", T.IntegerType()),
        T.StructField("trauma_level", T.IntegerType()),
    ]
)

STAFF = T.StructType(
    [
        T.StructField("staff_id", T.StringType()),
        T.StructField("hospital_id", T.StringType()),
        T.StructField("staff_name", T.StringType()),
        T.StructField("role", T.StringType()),
        T.StructField("department", T.StringType()),
        T.StructField("shift", T.StringType()),
        T.StructField("active_flag", T.IntegerType()),
    ]
)

STREAM_EVENTS = T.StructType(
    [
        T.StructField("incident_id", T.LongType()),
        T.StructField("incident_ts", T.StringType()),
        T.StructField("hospital_id", T.StringType()),
        T.StructField("incident_type", T.StringType()),
        T.StructField("severity", T.IntegerType()),
        T.StructField("patient_count", T.IntegerType()),
        T.StructField("response_duration_minutes", T.IntegerType()),
        T.StructField("triage_minutes", T.IntegerType()),
        T.StructField("cost_usd", T.DoubleType()),
    ]
)

INCIDENT_EVENTS = T.StructType(
    [
        T.StructField("event_id", T.StringType()),
        T.StructField("incident_id", T.LongType()),
        T.StructField("payload", T.StringType()),
    ]
)

INCIDENT_GROUPS = T.StructType(
    [
        T.StructField("incident_type", T.StringType()),
        T.StructField("incident_group_name", T.StringType()),
    ]
)

FEEDS = {
    "incidents": INCIDENTS,
    "hospitals": HOSPITALS,
    "staff": STAFF,
    "stream_events": STREAM_EVENTS,
    "incident_events": INCIDENT_EVENTS,
    "incident_groups": INCIDENT_GROUPS,
}

# Column order of the star fact.
FACT_COLUMNS = [
    "response_key",
    "incident_id",
    "date_key",
    "hospital_key",
    "incident_type_key",
    "shift_key",
    "severity",
    "patient_count",
    "triage_minutes",
    "ambulance_eta_minutes",
    "response_duration_minutes",
    "cost_usd",
    "is_breach_sla",
    "metadata_json",
]

# Column order of the natural-key core fact.
CORE_FACT_COLUMNS = [
    "response_key",
    "incident_id",
    "incident_ts",
    "hospital_id",
    "incident_type",
    "severity",
    "patient_count",
    "triage_minutes",
    "ambulance_eta_minutes",
    "response_duration_minutes",
    "cost_usd",
    "sla_breach_flag",
    "event_date",
    "metadata",
    "load_ts",
]

# Column order of the incident detail rows behind the dashboard.
DETAIL_COLUMNS = [
    "full_date",
    "hospital_name",
    "city",
    "incident_type",
    "severity",
    "patient_count",
    "triage_minutes",
    "response_duration_minutes",
    "cost_usd",
    "is_breach_sla",
]

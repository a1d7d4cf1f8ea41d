"""Raw landing tables and the natural-key core tables.

The raw layer keeps every delivered row, typed and parsed, with the time it
was landed; nothing is rejected there. The core fact holds valid incidents
only, keyed like the star fact but with the raw hospital id and type text in
place of surrogate keys, so unknown hospitals stay visible.
"""

from __future__ import annotations

import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ambulytics.functions.jsonvalue import normalized_json
from ambulytics.functions.timestamps import local_time
from ambulytics.operators.keys import dense_sequence
from ambulytics.operators.quality import parse_incident_fields
from ambulytics.plans.star import FACT_ORDER, HOSPITAL_COLUMNS
from ambulytics.sources.schemas import CORE_FACT_COLUMNS


def audit_time(loaded_at: datetime.datetime | None) -> Column:
    """The load's audit time as a zone-less timestamp: the given one, or the session's local time."""
    if loaded_at is None:
        return F.localtimestamp()
    return local_time(loaded_at)


def land_raw_incidents(incidents: DataFrame, loaded_at: datetime.datetime | None = None) -> DataFrame:
    """Every incidents row typed: times parsed (null when unusable), metadata as its JSON value, landing time."""
    parsed = parse_incident_fields(incidents)
    return parsed.select(
        "incident_id",
        F.col("event_ts").alias("incident_ts"),
        "hospital_id",
        "incident_type",
        "severity",
        "patient_count",
        F.col("response_start_parsed").alias("response_start_ts"),
        F.col("response_end_parsed").alias("response_end_ts"),
        "triage_minutes",
        "ambulance_eta_minutes",
        "city",
        "state",
        "cost_usd",
        F.to_json("metadata_value").alias("metadata"),
        audit_time(loaded_at).alias("ingestion_ts"),
    )


def land_incident_events(events: DataFrame, loaded_at: datetime.datetime | None = None) -> DataFrame:
    """JSON incident events with the payload's JSON value (null when unusable) and the landing time."""
    return events.select(
        "event_id",
        "incident_id",
        normalized_json("payload").alias("payload"),
        audit_time(loaded_at).alias("ingestion_ts"),
    )


def core_fact(valid: DataFrame, loaded_at: datetime.datetime | None = None) -> DataFrame:
    """Natural-key core fact over prepared valid incidents, numbered in the star fact's order."""
    keyed = dense_sequence(valid, FACT_ORDER, "response_key")
    return keyed.select(
        "response_key",
        "incident_id",
        F.col("event_ts").alias("incident_ts"),
        "hospital_id",
        "incident_type",
        "severity",
        "patient_count",
        "triage_minutes",
        "ambulance_eta_minutes",
        "response_duration_minutes",
        "cost_usd",
        F.col("is_breach_sla").alias("sla_breach_flag"),
        F.col("event_ts").cast("date").alias("event_date"),
        F.col("metadata_norm").alias("metadata"),
        audit_time(loaded_at).alias("load_ts"),
    ).select(*CORE_FACT_COLUMNS)


def core_rows(valid: DataFrame, loaded_at: datetime.datetime | None = None) -> DataFrame:
    """Core fact columns without response_key, for reports that never show it."""
    return valid.select(
        "incident_id",
        F.col("event_ts").alias("incident_ts"),
        "hospital_id",
        "incident_type",
        "severity",
        "patient_count",
        "triage_minutes",
        "ambulance_eta_minutes",
        "response_duration_minutes",
        "cost_usd",
        F.col("is_breach_sla").alias("sla_breach_flag"),
        F.col("event_ts").cast("date").alias("event_date"),
        F.col("metadata_norm").alias("metadata"),
        audit_time(loaded_at).alias("load_ts"),
    )


def core_hospital(hospitals: DataFrame) -> DataFrame:
    """Hospitals copied unchanged, no surrogate key."""
    return hospitals.select(*HOSPITAL_COLUMNS)

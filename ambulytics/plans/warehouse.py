"""Layered catalog: raw, core and mart databases and their typed tables.

Tables are created empty, before any load, as external Parquet tables under
a root folder, so a later load writes into the declared types. Creating is
idempotent: an existing table is left as it is.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ambulytics.session import join_path
from ambulytics.sources.sinks import ensure_database

# layer -> table -> DDL column list (partition columns last).
LAYERED_TABLES: dict[str, dict[str, str]] = {
    "raw": {
        "incidents_landing": (
            "incident_id BIGINT, incident_ts TIMESTAMP_NTZ, hospital_id STRING, incident_type STRING, "
            "severity INT, patient_count INT, response_start_ts TIMESTAMP_NTZ, response_end_ts TIMESTAMP_NTZ, "
            "triage_minutes INT, ambulance_eta_minutes INT, city STRING, state STRING, cost_usd DECIMAL(12,2), "
            "metadata STRING, ingestion_ts TIMESTAMP_NTZ"
        ),
        "incident_events_landing": "event_id STRING, incident_id BIGINT, payload STRING, ingestion_ts TIMESTAMP_NTZ",
    },
    "core": {
        "dim_date": (
            "date_key INT, full_date DATE, day_of_week VARCHAR(10), month_number INT, month_name VARCHAR(10), "
            "quarter_number INT, year_number INT"
        ),
        "dim_hospital": (
            "hospital_key INT, hospital_id VARCHAR(10), hospital_name VARCHAR(150), city VARCHAR(100), state VARCHAR(50), "
            "region VARCHAR(50), beds INT, trauma_level INT"
        ),
        "dim_incident_type": "incident_type_key INT, incident_type VARCHAR(100), severity_default INT",
        "dim_shift": "shift_key INT, shift_name STRING, shift_start_hour INT, shift_end_hour INT",
        "fact_emergency_response": (
            "response_key BIGINT, incident_id BIGINT, date_key INT, hospital_key INT, incident_type_key INT, "
            "shift_key INT, severity INT, patient_count INT, triage_minutes INT, ambulance_eta_minutes INT, "
            "response_duration_minutes INT, cost_usd DECIMAL(12,2), is_breach_sla BOOLEAN, metadata_json STRING"
        ),
        "fact_emergency_response_monthly": (
            "response_key BIGINT, incident_id BIGINT, incident_ts TIMESTAMP_NTZ, date_key INT, hospital_key INT, "
            "incident_type_key INT, shift_key INT, severity INT, patient_count INT, triage_minutes INT, "
            "ambulance_eta_minutes INT, response_duration_minutes INT, cost_usd DECIMAL(12,2), "
            "is_breach_sla BOOLEAN, created_at TIMESTAMP_NTZ, incident_month INT"
        ),
        "dim_region": "region_key INT, region_name STRING",
        "dim_state": "state_key INT, state_code STRING, region_key INT",
        "dim_city": "city_key INT, city_name STRING, state_key INT",
        "dim_hospital_norm": (
            "hospital_key INT, hospital_id STRING, hospital_name STRING, city_key INT, beds INT, trauma_level INT"
        ),
        "dim_incident_group": "incident_group_key INT, incident_group_name STRING",
        "dim_incident_type_norm": (
            "incident_type_key INT, incident_type STRING, incident_group_key INT, severity_default INT"
        ),
        "stg_staff": (
            "staff_id STRING, hospital_id STRING, staff_name STRING, role STRING, department STRING, "
            "shift STRING, active_flag INT"
        ),
        "core_fact": (
            "response_key BIGINT, incident_id BIGINT, incident_ts TIMESTAMP_NTZ, hospital_id STRING, "
            "incident_type STRING, severity INT, patient_count INT, triage_minutes INT, ambulance_eta_minutes INT, "
            "response_duration_minutes INT, cost_usd DECIMAL(12,2), sla_breach_flag BOOLEAN, event_date DATE, "
            "metadata STRING, load_ts TIMESTAMP_NTZ"
        ),
        "core_hospital": (
            "hospital_id STRING, hospital_name STRING, city STRING, state STRING, region STRING, beds INT, "
            "trauma_level INT"
        ),
    },
    "mart": {
        "daily_hospital_metrics": (
            "hospital_id STRING, incident_count BIGINT, avg_response_duration DOUBLE, avg_triage_minutes DOUBLE, "
            "sla_breach_count BIGINT, event_date DATE"
        ),
        "dashboard_summary": (
            "full_date DATE, hospital_name STRING, incident_type STRING, incident_count BIGINT, response_minutes BIGINT, "
            "triage_count BIGINT, triage_minutes BIGINT, sla_breach_count BIGINT, total_cost_usd DECIMAL(22,2)"
        ),
    },
}

PARTITION_COLUMNS = {
    "fact_emergency_response_monthly": "incident_month",
    "daily_hospital_metrics": "event_date",
}


def create_layered_tables(spark: SparkSession, root: str, prefix: str = "") -> DataFrame:
    """Create the layer databases and their typed tables if absent; list them with their schemas."""
    rows = []
    for layer, tables in LAYERED_TABLES.items():
        database = f"{prefix}{layer}"
        ensure_database(spark, database)
        for table, columns in tables.items():
            partition = PARTITION_COLUMNS.get(table)
            partitioned = f" PARTITIONED BY ({partition})" if partition else ""
            location = join_path(root, layer, table)
            spark.sql(
                f"CREATE TABLE IF NOT EXISTS `{database}`.`{table}` ({columns}) USING parquet"
                f"{partitioned} LOCATION '{location}'"
            )
            schema = spark.table(f"`{database}`.`{table}`").schema
            rows.append((layer, database, table, len(schema.fields), schema.simpleString()))
    return spark.createDataFrame(
        rows,
        T.StructType(
            [
                T.StructField("layer", T.StringType()),
                T.StructField("database_name", T.StringType()),
                T.StructField("table_name", T.StringType()),
                T.StructField("column_count", T.IntegerType()),
                T.StructField("table_schema", T.StringType()),
            ]
        ),
    )


def _typed(spark: SparkSession, table: str, rows: DataFrame) -> DataFrame:
    """Rows with the columns of a table, bound by name and cast to the declared types."""
    return rows.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in spark.table(table).schema.fields])


def append_to_table(spark: SparkSession, table: str, rows: DataFrame) -> None:
    """Append rows to a typed table, binding columns by name and casting to the declared types."""
    _typed(spark, table, rows).write.insertInto(table)


def replace_rows(spark: SparkSession, table: str, rows: DataFrame) -> None:
    """Replace all rows of a table, which keeps its declared types and properties; it is created if absent."""
    if not spark.catalog.tableExists(table):
        rows.limit(0).write.format("parquet").saveAsTable(table)
    _typed(spark, table, rows).write.insertInto(table, overwrite=True)

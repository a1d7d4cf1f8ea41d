"""The full star refresh and the KPI batch job.

``build_star_schema`` validates the raw incident feed, builds the star
dimensions and fact, writes them as Parquet, stages the staff roster, and
publishes the six tables by name. Every check finishes (a Spark action)
before the first write starts, and in strict mode any rejected row stops the
job with nothing written. A rerun overwrites every table in full.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ambulytics.plans import reports
from ambulytics.plans.star import StarModel, fact_rows, number_fact
from ambulytics.session import join_path
from ambulytics.sources.sinks import publish, write_parquet

STAR_TABLES = ("dim_date", "dim_shift", "dim_incident_type", "dim_hospital", "fact_emergency_response")


class LoadRejected(RuntimeError):
    """Raised in strict mode when the feed has rows that break a load rule."""


@dataclass(frozen=True)
class StarLoadResult:
    curated_root: str
    database: str
    fact_rows: int
    dim_date_rows: int
    dim_hospital_rows: int
    dim_incident_type_rows: int
    rejected_rows: int


def build_star_schema(
    spark: SparkSession,
    incidents: DataFrame,
    hospitals: DataFrame,
    staff: DataFrame,
    curated_root: str,
    database: str = "core",
    strict: bool = True,
    sla_minutes: int = 40,
) -> StarLoadResult:
    """Validate, build, write and publish the star schema; return the written row counts."""
    model = StarModel(incidents, hospitals, sla_minutes, checkpoint=True)

    # Checks: all of them run before anything is written.
    checks = model.prepared.agg(
        F.count_if(F.size("broken_rules") > 0).alias("rejected"),
    ).first()
    rejected = int(checks["rejected"])
    bad_hospitals = (
        hospitals.groupBy("hospital_id")
        .agg(F.count(F.lit(1)).alias("n"))
        .where(F.col("hospital_id").isNull() | (F.col("n") > 1))
        .limit(1)
        .count()
    )
    if strict and (rejected or bad_hospitals):
        raise LoadRejected(
            f"{rejected} incident rows break a load rule; hospital ids unique and present: {not bad_hospitals}"
        )

    def path(name: str) -> str:
        return join_path(curated_root, name)

    # Rejected rows are set aside with the rules they break.
    # A refresh replaces every table in full.
    replace = "overwrite"
    write_parquet(
        model.prepared.where(F.size("broken_rules") > 0).select(*incidents.columns, "broken_rules"),
        path("rejected_incidents"),
        mode=replace,
    )
    written = {
        "dim_date": model.dim_date,
        "dim_shift": model.dim_shift,
        "dim_incident_type": model.dim_incident_type,
        "dim_hospital": model.dim_hospital,
    }
    for name, df in written.items():
        write_parquet(df, path(name), mode=replace, files=1 if name == "dim_shift" else None)
    # The fact looks keys up in the dimensions as written, not recomputed.
    hospitals_dim = spark.read.parquet(path("dim_hospital"))
    types_dim = spark.read.parquet(path("dim_incident_type"))
    facts = fact_rows(model.valid, hospitals_dim, types_dim)
    written["fact_emergency_response"] = number_fact(facts)
    written["stg_staff"] = staff
    write_parquet(written["fact_emergency_response"], path("fact_emergency_response"), mode=replace)
    write_parquet(staff, path("stg_staff"), mode=replace)

    for name in (*STAR_TABLES, "stg_staff"):
        publish(spark, database, name, path(name), written[name].schema)

    def rows(name: str) -> int:
        return spark.read.parquet(path(name)).count()

    return StarLoadResult(
        curated_root=curated_root,
        database=database,
        fact_rows=rows("fact_emergency_response"),
        dim_date_rows=rows("dim_date"),
        dim_hospital_rows=rows("dim_hospital"),
        dim_incident_type_rows=rows("dim_incident_type"),
        rejected_rows=rejected,
    )


def load_counts(spark: SparkSession, result: StarLoadResult) -> DataFrame:
    """The load report as a one-row DataFrame."""
    return spark.createDataFrame(
        [
            (
                result.fact_rows,
                result.dim_date_rows,
                result.dim_hospital_rows,
                result.dim_incident_type_rows,
                result.rejected_rows,
            )
        ],
        "fact_rows bigint, dim_date_rows bigint, dim_hospital_rows bigint, "
        "dim_incident_type_rows bigint, rejected_rows bigint",
    )


def run_daily_kpis(spark: SparkSession, curated_root: str, output_path: str, files: int | None = None) -> DataFrame:
    """Batch KPI job: read the curated fact and hospital dimension, overwrite ``daily_kpis``, return it."""
    fact = spark.read.parquet(join_path(curated_root, "fact_emergency_response"))
    hospitals_dim = spark.read.parquet(join_path(curated_root, "dim_hospital"))
    write_parquet(reports.daily_hospital_kpis(fact, hospitals_dim), output_path, mode="overwrite", files=files)
    return spark.read.parquet(output_path)

"""Table sinks: Parquet datasets and catalog tables over them.

A published table is an external catalog table over a Parquet folder, so the
data is written once and the catalog only records where it is.

Writes refuse to touch existing data unless the caller asks for ``append``
or, where a job's purpose is to replace a table, ``overwrite``.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ambulytics.session import join_path, shared_root


def write_parquet(
    df: DataFrame,
    path: str,
    mode: str = "errorifexists",
    partition_by: Sequence[str] = (),
    files: int | None = None,
) -> None:
    """Write a Parquet dataset. ``files`` asks for that many output files; by default output stays parallel.

    ``mode`` is Spark's save mode; the default fails if data is already there.
    """
    if files is not None:
        df = df.repartition(files)
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def _quote(name: str) -> str:
    return ".".join(f"`{part}`" for part in name.split("."))


def ensure_database(spark: SparkSession, database: str) -> None:
    """Create a catalog database if absent, with its folder under the shared root."""
    if spark.catalog.databaseExists(database):
        return
    location = join_path(shared_root(spark), "warehouse", f"{database}.db")
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {_quote(database)} LOCATION '{location}'")


def publish(spark: SparkSession, database: str, name: str, path: str, schema: StructType | None = None) -> str:
    """Register (or re-point) ``database.name`` as an external Parquet table at ``path``.

    Given the written schema, the catalog does not have to infer it from the files. A table of the same
    schema is moved to the new folder in one step, so readers always find it; with another schema it is created
    anew. Either way it keeps its properties, such as its classification.
    """
    ensure_database(spark, database)
    full = f"{database}.{name}"
    kept = ""
    if spark.catalog.tableExists(full):
        if schema is not None and spark.table(full).schema.simpleString() == schema.simpleString():
            spark.sql(f"ALTER TABLE {_quote(full)} SET LOCATION {sql_text(path)}")
            spark.catalog.refreshTable(full)
            return full
        own = [r for r in spark.sql(f"SHOW TBLPROPERTIES {_quote(full)}").collect() if not r["key"].startswith("transient")]
        kept = ", ".join(f"{sql_text(r['key'])} = {sql_text(r['value'])}" for r in own)
    columns = ""
    if schema is not None:
        columns = " (" + ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields) + ")"
    spark.sql(f"DROP TABLE IF EXISTS {_quote(full)}")
    spark.sql(f"CREATE TABLE {_quote(full)}{columns} USING parquet LOCATION {sql_text(path)}" + (f" TBLPROPERTIES ({kept})" if kept else ""))
    return full


def sql_text(text: str) -> str:
    """A text as a literal in SQL."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def append_to_table(df: DataFrame, database: str, name: str) -> str:
    """Add rows to ``database.name``, by column name; the table is created if it is absent."""
    ensure_database(df.sparkSession, database)
    full = f"{database}.{name}"
    df.write.mode("append").format("parquet").saveAsTable(full)
    return full


def append_missing(rows: DataFrame, table: str, keys: Sequence[str], partition: str) -> None:
    """Add to ``database.name`` the rows whose keys it does not hold yet, once each; the table is created if absent.

    Doing it again, after a failure in the middle too, changes nothing, so a job may repeat it safely. Only the
    table's partitions that the rows belong to are read: rows with equal keys must agree in ``partition``, a column
    with few values such as a date. Of differing rows with equal keys the first by its values is taken. Null
    keys equal each other. One writer at a time.
    """
    spark = rows.sparkSession
    ensure_database(spark, table.split(".")[0])
    others = [c for c in rows.columns if c not in keys]
    once = rows.groupBy(*keys).agg(F.min(F.struct(*others)).alias("__row")).select(*keys, "__row.*").persist()
    try:
        if spark.catalog.tableExists(table):
            # Another session, such as a restarted stream, may have written since.
            spark.catalog.refreshTable(table)
            # One value per date, or whatever the table is partitioned by.
            touched = [r[0] for r in once.select(partition).distinct().collect()]
            stored = spark.table(table).where(F.col(partition).isin(touched)).select(*[F.col(k).alias(f"__{k}") for k in keys])
            known = reduce(and_, [F.col(k).eqNullSafe(F.col(f"__{k}")) for k in keys])
            new = once.join(stored, known, "left_anti").select(*spark.table(table).columns)
            new.repartitionByRange(partition, *keys).write.insertInto(table)
        else:
            once.repartitionByRange(partition, *keys).write.format("parquet").partitionBy(partition).saveAsTable(table)
    finally:
        once.unpersist()

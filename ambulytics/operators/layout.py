"""Physical layouts that let readers skip data, and independent copies.

* Monthly and daily partitions: a reader's filter on the partition column
  prunes whole folders; a time-range read adds the month predicate itself,
  since a filter on the timestamp alone prunes nothing.
* Clustering: rows range-partitioned and sorted on the filter columns give
  files with narrow, mostly disjoint min/max ranges, so Parquet statistics
  skip files and row groups.
* Lookup layout: clustering plus Parquet bloom filters on the equality keys.
* Grid layout: every filter column is cut into slices, and each file holds one slice of every column, so a
  filter on any one of them skips most files. Clustering mainly helps filters on its first column.
"""

from __future__ import annotations

import datetime
from collections import Counter
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ambulytics.functions.timestamps import local_time, month_key
from ambulytics.session import tasks_for


def with_month(fact: DataFrame, ts: str = "incident_ts", name: str = "incident_month") -> DataFrame:
    """Add the half-open month ``yyyyMM`` of a timestamp column."""
    return fact.withColumn(name, month_key(ts))


def _row_hash(df: DataFrame) -> Column:
    """A last ordering column that tells rows with equal keys apart."""
    return F.xxhash64(*[c for c, kind in df.dtypes if not kind.startswith(("map", "variant"))])


def write_partitioned(df: DataFrame, path: str, by: str, mode: str = "errorifexists", in_ranges: bool = False) -> None:
    """Write one folder per value of ``by``, each by a few tasks.

    Rows are dealt by range on ``by`` and then on a hash of the row, so a value with a large
    share of the rows gets as many files as it needs, and a small one mostly a single file.

    Rows that already lie in ranges of ``by``, like those just numbered by time when ``by`` is
    their month, are written where they are: set ``in_ranges`` for them.
    """
    dealt = df if in_ranges else df.repartitionByRange(tasks_for(df), by, _row_hash(df))
    dealt.write.mode(mode).partitionBy(by).parquet(path)


def month_bounds(start: datetime.datetime, end: datetime.datetime) -> tuple[int, int]:
    """First and last ``yyyyMM`` touched by the half-open range [start, end)."""
    last = end - datetime.timedelta(microseconds=1)
    return start.year * 100 + start.month, last.year * 100 + last.month


def read_time_range(
    spark: SparkSession,
    path: str,
    start: datetime.datetime,
    end: datetime.datetime,
    ts: str = "incident_ts",
    month: str = "incident_month",
) -> DataFrame:
    """Rows with start <= ts < end from a month-partitioned table, reading only the months touched."""
    first, last = month_bounds(start, end)
    return (
        spark.read.parquet(path)
        .where(F.col(month).between(first, last))
        .where((F.col(ts) >= local_time(start)) & (F.col(ts) < local_time(end)))
    )


def write_clustered(df: DataFrame, path: str, by: Sequence[str], files: int | None = None, mode: str = "errorifexists") -> None:
    """Range-partition files on ``by`` and sort rows within each file by the same columns."""
    n = files or tasks_for(df)
    df.repartitionByRange(n, *by, _row_hash(df)).sortWithinPartitions(*by).write.mode(mode).parquet(path)


def write_for_lookup(
    df: DataFrame,
    path: str,
    keys: Sequence[str],
    files: int | None = None,
    expected_distinct: int = 1_000_000,
    mode: str = "errorifexists",
) -> None:
    """Clustered on the lookup keys, with a Parquet bloom filter per key column."""
    n = files or tasks_for(df)
    writer = df.repartitionByRange(n, *keys, _row_hash(df)).sortWithinPartitions(*keys).write.mode(mode)
    for k in keys:
        writer = writer.option(f"parquet.bloom.filter.enabled#{k}", "true").option(
            f"parquet.bloom.filter.expected.ndv#{k}", str(expected_distinct)
        )
    writer.parquet(path)


def lookup(spark: SparkSession, path: str, equals: dict[str, object]) -> DataFrame:
    """Rows whose columns equal the given values exactly; a None value matches nothing."""
    df = spark.read.parquet(path)
    cond = F.lit(True)
    for column, value in equals.items():
        cond = cond & (F.col(column) == F.lit(value)) if value is not None else F.lit(False)
    return df.where(cond)


def slice_starts(values: Sequence, slices: int) -> list:
    """The first values of all slices but the first, for slices of about equal weight that never split a value."""
    starts, seen, last = [], 0, 0
    for value, n in sorted(Counter(values).items()):
        current = int(slices * (seen + n / 2) / len(values))
        if current > last and seen:
            starts.append(value)
        seen, last = seen + n, max(last, current)
    return starts


def write_grid(df: DataFrame, path: str, by: Sequence[str], slices: int = 4, sample_rows: int = 20_000, mode: str = "errorifexists") -> None:
    """Write files that each hold one slice of every column in ``by``.

    The slices are cut after a sample of about ``sample_rows`` rows; it decides how even the files are, not which rows they
    hold. Nulls lie in the first slice. Large cells of the grid are dealt to several files. The cell is a partition column of
    the stored table, ``grid_cell``.
    """
    n = tasks_for(df)
    share = min(1.0, sample_rows / max(df.count(), 1))
    sample = df.where(F.pmod(_row_hash(df), F.lit(1_000_003)) < share * 1_000_003).select(*by).toPandas()
    cell = F.lit(0)
    for column in by:
        starts = slice_starts(sample[column].dropna().tolist(), slices)
        number = sum((F.coalesce((F.col(column) >= F.lit(x)).cast("int"), F.lit(0)) for x in starts), F.lit(0))
        cell = cell * slices + number
    celled = df.withColumn("grid_cell", cell)
    celled.repartitionByRange(n, "grid_cell", _row_hash(df)).write.mode(mode).partitionBy("grid_cell").parquet(path)


def files_left_by_value(spark: SparkSession, path: str, by: Sequence[str]) -> DataFrame:
    """For each value of the columns: its rows, and the files whose lowest and highest values leave it possible, of all files."""
    stored = spark.read.parquet(path)
    texts = [F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("column_value")) for c in by]
    entries = stored.select(F.col("_metadata.file_path").alias("file"), F.inline(F.array(*texts)))
    rows = entries.where(F.col("column_value").isNotNull()).groupBy("column_name", "column_value").agg(F.count(F.lit(1)).alias("matching_rows"))
    ranges = entries.groupBy("column_name", "file").agg(F.min("column_value").alias("low"), F.max("column_value").alias("high"))
    # Files with the same range count as one entry; what is left per column is bounded by the grid and the file count.
    ranges = ranges.groupBy("column_name", "low", "high").agg(F.count(F.lit(1)).alias("n"))
    ranges = ranges.groupBy("column_name").agg(F.sum("n").alias("files_total"), F.collect_list(F.struct("low", "high", "n")).alias("ranges"))
    value = F.col("column_value")
    possible = F.filter("ranges", lambda r: (r["low"] <= value) & (value <= r["high"]))
    left = F.aggregate(possible, F.lit(0).cast("long"), lambda total, r: total + r["n"])
    return rows.join(F.broadcast(ranges), "column_name").select("column_name", "column_value", "matching_rows", "files_total", left.alias("files_left"))


def snapshot_table(spark: SparkSession, source_table: str, target_table: str, path: str) -> DataFrame:
    """Copy a table as it is now into a new table with its own files; return the copy.

    The target table and folder must not exist yet: a snapshot never replaces data.
    """
    spark.table(source_table).write.mode("errorifexists").option("path", path).saveAsTable(target_table)
    return spark.table(target_table)

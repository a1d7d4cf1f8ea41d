"""Small helpers the operators share: durable intermediate tables and Arrow columns."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ambulytics.session import fresh_location


def saved(df: DataFrame, label: str) -> DataFrame:
    """Write df once to the cluster's shared folder and read it back.

    Later steps then start from a table that any executor can read, so a lost executor never
    makes Spark compute a row number or a sampled partition twice with different results.
    """
    location = fresh_location(df.sparkSession, label)
    df.write.option("compression", "zstd").parquet(location)
    return df.sparkSession.read.schema(df.schema).parquet(location)


def drop_rows(docs: DataFrame, rejected: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """The rows of docs without those that rejected returns, given and returned by doc_id.

    For rejected, every row gets a doc_id of its own, in the order of the real ones with nulls last, so
    rows that share an id, or have none, are decided and dropped one by one.
    """
    number = "row_number"
    while number in docs.columns:
        number += "_"
    rows = saved(docs.withColumn(number, F.monotonically_increasing_id()), "numbered-rows")
    own = F.struct(F.col("doc_id").isNull().alias("missing"), F.col("doc_id").alias("id"), F.col(number).alias("number"))
    dropped = rejected(rows.withColumn("doc_id", own).drop(number)).select(F.col("doc_id.number").alias(number))
    return rows.join(dropped, number, "left_anti").select(docs.columns)


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One input table of a folder."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def type_of(df: DataFrame, column: str) -> str:
    """SQL type of a column, for the schema of a function that passes the column on."""
    return df.schema[column].dataType.simpleString()


def small_batches(batches: Iterator[pa.RecordBatch], text: int, size: int = 4 << 20) -> Iterator[pa.RecordBatch]:
    """Views of the batches that hold about size bytes in column number text, or one longer text.

    What a function derives from a batch stays as small, however long the texts are.
    """
    for batch in batches:
        ends = np.cumsum(pc.fill_null(pc.binary_length(batch.column(text)), 0).to_numpy(zero_copy_only=False), dtype=np.int64)
        start = 0
        while start < batch.num_rows:
            limit = size + (ends[start - 1] if start else 0)
            end = max(int(np.searchsorted(ends, limit, "right")), start + 1)
            yield batch.slice(start, end - start)
            start = end
    # Spark keeps the worker for later tasks, and Arrow would keep the memory that this one has freed.
    pa.default_memory_pool().release_unused()

"""Dense surrogate keys 1..N in a total order, computed in parallel.

A window ``row_number()`` without a partition moves every row into one task.
Instead the rows are range-partitioned on the ordering columns (Spark samples
the bounds, so a hot value is spread over partitions as long as the later
columns vary), sorted within each partition, and numbered by position. The
per-partition row counts -- one small row per partition -- give each
partition its offset, which is broadcast back. The result equals a global
numbering in the order given.

The positioned rows are checkpointed (to the cluster's checkpoint folder)
before they are counted: the counts and the final keys must come from the
same partitions, and two separate evaluations could sample different range
bounds. The checkpoint also cuts the lineage, so a lost executor never
renumbers rows.

The ordering must be total over the rows that should differ; rows that tie on
every ordering column are numbered in arbitrary order among themselves.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ambulytics.session import shared_root, shuffled_over, tasks_for

_PART = "__seq_part"
_POS = "__seq_pos"
_ROWS = "__seq_rows"
_OFFSET = "__seq_offset"


def _sort_columns(order_by: Sequence) -> list[Column]:
    return [F.col(c).asc_nulls_first() if isinstance(c, str) else c for c in order_by]


def _positioned(df: DataFrame, keys: list[Column], num_partitions: int | None) -> DataFrame:
    """Rows in ranges of the keys, with their partition and place in it; by default the partitions grow with the rows."""
    spark = df.sparkSession
    parts = num_partitions or tasks_for(df)
    shared_root(spark)
    with shuffled_over(spark, parts):
        return (
            df.repartitionByRange(parts, *keys)
            .sortWithinPartitions(*keys)
            .withColumn(_PART, F.spark_partition_id())
            .withColumn(
                _POS,
                F.monotonically_increasing_id() - F.shiftleft(F.col(_PART).cast("long"), 33),
            )
            .checkpoint(eager=True)
        )


def dense_sequence(
    df: DataFrame,
    order_by: Sequence,
    name: str,
    num_partitions: int | None = None,
) -> DataFrame:
    """Add ``name`` (bigint) numbering the rows 1..N in ascending ``order_by`` (nulls first)."""
    keys = _sort_columns(order_by)
    ranged = _positioned(df, keys, num_partitions)
    sizes = ranged.groupBy(_PART).agg(F.count(F.lit(1)).alias(_ROWS))
    # At most `parts` rows: safe to order in one task and to broadcast.
    offsets = sizes.select(
        _PART,
        F.coalesce(
            F.sum(_ROWS).over(
                Window.orderBy(_PART).rowsBetween(Window.unboundedPreceding, -1)
            ),
            F.lit(0),
        ).alias(_OFFSET),
    )
    return (
        ranged.join(F.broadcast(offsets), _PART)
        .withColumn(name, F.col(_OFFSET) + F.col(_POS) + 1)
        .drop(_PART, _POS, _OFFSET)
    )


def dense_int_keys(df: DataFrame, order_by: Sequence, name: str) -> DataFrame:
    """Like :func:`dense_sequence`, typed int, for dimension keys."""
    return dense_sequence(df, order_by, name).withColumn(name, F.col(name).cast("int"))


def sequence_within(
    df: DataFrame,
    partition_by: Sequence[str],
    order_by: Sequence,
    name: str,
    num_partitions: int | None = None,
) -> DataFrame:
    """Add ``name`` numbering the rows 1..n within each group of ``partition_by``, in ``order_by`` order.

    The same range-partition and offset scheme as :func:`dense_sequence`,
    with offsets kept per group: a group may span several partitions, and
    its rows in a partition start after its rows in earlier partitions. No
    group is ever gathered into one task, however large it is. Null group
    values form their own group.
    """
    groups = list(partition_by)
    keys = _sort_columns(groups) + _sort_columns(order_by)
    ranged = _positioned(df, keys, num_partitions)
    # One row per (partition, group): at most partitions + groups rows.
    stats = ranged.groupBy(_PART, *groups).agg(
        F.count(F.lit(1)).alias(_ROWS), F.min(_POS).alias("__seq_first")
    )
    earlier = Window.partitionBy(*groups).orderBy(_PART).rowsBetween(Window.unboundedPreceding, -1)
    offsets = stats.select(
        _PART,
        *groups,
        "__seq_first",
        F.coalesce(F.sum(_ROWS).over(earlier), F.lit(0)).alias(_OFFSET),
    ).withColumnsRenamed({g: f"__seq_g_{i}" for i, g in enumerate(groups)})
    cond = ranged[_PART] == offsets[_PART]
    for i, g in enumerate(groups):
        cond = cond & ranged[g].eqNullSafe(offsets[f"__seq_g_{i}"])
    return (
        ranged.join(offsets, cond)
        .withColumn(name, F.col(_OFFSET) + F.col(_POS) - F.col("__seq_first") + 1)
        .select(*df.columns, name)
    )


def dense_rank_within(
    df: DataFrame,
    partition_by: Sequence[str],
    order_by: Column,
    value: str,
    name: str,
) -> DataFrame:
    """Dense rank of ``value`` within each group, by the ordering ``order_by`` of that column.

    Equal values share a rank and the next rank is not skipped. Only the
    distinct (group, value) pairs are numbered, then joined back (null-safe)
    to the rows.
    """
    groups = list(partition_by)
    distinct = df.select(*groups, value).distinct()
    ranked = sequence_within(distinct, groups, [order_by], name)
    renamed = ranked.withColumnsRenamed({c: f"__rank_{c}" for c in [*groups, value]})
    cond = F.lit(True)
    for c in [*groups, value]:
        cond = cond & df[c].eqNullSafe(renamed[f"__rank_{c}"])
    return df.join(renamed, cond).select(*df.columns, F.col(name).cast("int").alias(name))

"""Ranking helpers."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k_dense(df: DataFrame, partition_by: Sequence[str], order_by: Sequence[Column], k: int, rank_name: str) -> DataFrame:
    """Rows whose dense rank within their partition is at most k; ties can give more than k rows.

    Spark plans the rank filter as a per-partition group limit before the
    shuffle, so only candidate rows move.
    """
    w = Window.partitionBy(*partition_by).orderBy(*order_by)
    return df.withColumn(rank_name, F.dense_rank().over(w)).where(F.col(rank_name) <= k)

"""Connected components of a graph given by its edges."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ambulytics.llm.tables import saved

BLOCK_EDGES = 200_000


def _joined(edges: Iterator[tuple[int, int]]) -> tuple[list[int], list[int]]:
    """Every node of edges that is not the smallest of its component, and that smallest one."""
    parent: dict[int, int] = {}

    def root(x: int) -> int:
        top = x
        while (above := parent.get(top, top)) != top:
            top = above
        while x != top:
            parent[x], x = top, parent.get(x, x)
        return top

    for a, b in edges:
        a, b = root(a), root(b)
        if a != b:
            parent[max(a, b)] = min(a, b)
    nodes = list(parent)
    return nodes, [root(x) for x in nodes]


def _contracted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The edges, a block at a time, as links from each node to the smallest one that the block reaches."""

    def links(block: list[pa.RecordBatch]) -> pa.RecordBatch:
        edges = pa.Table.from_batches(block)
        found = _joined(zip(edges.column(0).to_pylist(), edges.column(1).to_pylist(), strict=True))
        return pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in found], ["a", "b"])

    block: list[pa.RecordBatch] = []
    for batch in batches:
        block.append(batch)
        if sum(x.num_rows for x in block) >= BLOCK_EDGES:
            yield links(block)
            block = []
    if block:
        yield links(block)


def _settled(links: DataFrame) -> bool:
    """Whether every node links to one root, and no root to another."""
    ends = links.select(F.col("a").alias("node"), F.lit(1).alias("up")).union(links.select("b", F.lit(0)))
    nodes = ends.groupBy("node").agg(F.sum("up").alias("up"), F.min("up").alias("least"))
    return nodes.where("up > 1 or (up = 1 and least = 0)").isEmpty()


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, root) for every node of edges (a, b) other than the roots; root is the smallest node reached.

    Each block of edges is first joined up on its own. Two steps then alternate until every node
    links to its root: each node links its larger neighbours to the smallest one, then its smaller
    neighbours. Every step is a minimum per node, combined before the shuffle, and a join, so a
    node with very many neighbours needs no task of its own.
    """
    links = saved(edges.where("a <> b").select("a", "b").mapInArrow(_contracted, "a bigint, b bigint"), "links")
    while not _settled(links):
        both = links.union(links.select("b", "a"))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
        large = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(least, "a").where("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b"))
        links = saved(small.union(least.select("a", F.col("m").alias("b"))).distinct(), "links")
    return links.select(F.col("a").alias("node"), F.col("b").alias("root"))

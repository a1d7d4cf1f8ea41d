"""Hard negatives for contrastive training: for an anchor and each of its nearest rows of the same label, the
rows of other labels that score just below.

Scores are inner products of integer vectors. They are searched by thresholds, in the manner of L2AP. Tasks
index their rows by dimension, leaving out those leading dimensions whose norm alone can't reach any anchor's
threshold. Partial scores add up over the indexed dimensions; what the rest could add at most, the product of
the remaining norms, rules most pairs out before they are computed in full. Thresholds start high and are
lowered only for anchors whose windows aren't full yet, down to the window's own end, so nothing is missed.

Anchors with equal vectors and labels are one search. Of rows with equal vectors and labels, those with the smallest ids
suffice to fill any window, so a very common vector costs no more than another. Anchors are searched in blocks of bounded
size against all rows; every task hands on at most the rows that fill a window.

Rows without an id, label or vector, and those with null or non-finite components, take no part. Shorter vectors count as
filled up with zeros. Equal scores are ordered by id. Rows that repeat id, label and vector count once, and no row with the anchor's id is a
partner of it. Only scores of 0 and more can have a window, so positives below have no negatives. Other columns are ignored.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ambulytics.llm.tables import read_table, saved
from ambulytics.llm.vectors import exact_product, from_binary, integer_matrix, is_finite, to_binary

POSITIVES = 5
NEGATIVES = 5
#: A negative scores at least so many hundredths of the positive's score.
LEAST_PERCENT = 80
ANCHORS_PER_BLOCK = 4096
ROWS_PER_INDEX = 1024
SEGMENT = 16
#: Thresholds of one search after the other: shares of the highest score there can be, and of the positive's score.
POSITIVE_STEPS = (0.8, 0.5, 0.0)
NEGATIVE_STEPS = (0.95, 0.0)


@dataclass
class Searches:
    """Vectors and labels to search for, and for each of them windows of scores, from lowest to highest."""

    vectors: np.ndarray
    labels: np.ndarray
    lowest: np.ndarray
    highest: np.ndarray
    same_label: bool
    wanted: int


class DimensionIndex:
    """Rows by dimension, without the leading dimensions that can't reach a threshold by themselves.

    ``reach`` is the least norm that a row's part must have to reach the threshold of any search.
    """

    def __init__(self, rows: np.ndarray, reach: float):
        self.norms = np.sqrt(np.pad(np.cumsum(rows.astype(np.float64) ** 2, axis=1), ((0, 0), (1, 0))))
        left_out = (self.norms < reach).sum(1) - 1
        starts = np.clip(left_out, 0, rows.shape[1]) // SEGMENT * SEGMENT
        self.order = np.argsort(starts, kind="stable")
        self.starts = starts[self.order]
        self.rows, self.norms = rows[self.order], self.norms[self.order]

    def reaching(self, vectors: np.ndarray, norms: np.ndarray, thresholds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Pairs (vector, row, score) with at least the vector's threshold; norms are those of the vectors' leading parts."""
        width = self.rows.shape[1]
        scores = np.zeros((len(vectors), len(self.rows)), np.int64)
        for start in range((width - 1) // SEGMENT * SEGMENT, -1, -SEGMENT):
            listed = int(np.searchsorted(self.starts, start, "right"))
            if listed:
                part = slice(start, start + SEGMENT)
                scores[:, :listed] += exact_product(vectors[:, part], self.rows[:listed, part].T)
        rest = norms[:, self.starts] * self.norms[np.arange(len(self.rows)), self.starts]
        # Scores are whole numbers, so half a point covers the rounding of the norms.
        a, b = np.nonzero(scores + rest >= thresholds[:, None] - 0.5)
        found = scores[a, b]
        for start in range(0, int(self.starts.max(initial=0)), SEGMENT):
            open_ = np.flatnonzero(self.starts[b] > start)
            part = slice(start, start + SEGMENT)
            for at in range(0, len(open_), 1 << 18):
                some = open_[at : at + (1 << 18)]
                found[some] += np.einsum("ij,ij->i", vectors[a[some], part], self.rows[b[some], part])
        enough = found >= thresholds[a]
        return a[enough], self.order[b[enough]], found[enough]


def _first(window: np.ndarray, score: np.ndarray, row: np.ndarray, wanted: int) -> np.ndarray:
    """Positions of the wanted first entries of each window: higher scores first, then smaller ids."""
    order = np.lexsort((row, -score, window))
    ends = np.flatnonzero(np.diff(window[order], prepend=-1))
    place = np.arange(len(order)) - np.repeat(ends, np.diff(ends, append=len(order)))
    return order[place < wanted]


def _search(searches: Searches):
    """The first rows of each window among those of a task."""
    slots = searches.lowest.shape[1]
    vectors = searches.vectors
    norms = np.sqrt(np.pad(np.cumsum(vectors.astype(np.float64) ** 2, axis=1), ((0, 0), (1, 0))))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lowest = searches.lowest.copy()
        best = [np.zeros(0, np.int64)] * 3
        for batch in batches:
            ids, labels = (batch.column(k).to_numpy() for k in (0, 1))
            table = from_binary(batch.column(2), np.dtype(np.int64), vectors.shape[1])
            for at in range(0, len(table), ROWS_PER_INDEX):
                part = slice(at, at + ROWS_PER_INDEX)
                thresholds = lowest.min(1)
                with np.errstate(divide="ignore", invalid="ignore"):
                    reach = np.nanmin(np.where(thresholds > 0, (thresholds - 0.5) / norms[:, -1], 0))
                a, b, score = DimensionIndex(table[part], reach).reaching(vectors, norms, thresholds)
                match = (searches.labels[a] == labels[part][b]) == searches.same_label
                a, b, score = a[match], b[match], score[match]
                found = [best]
                for slot in range(slots):
                    inside = (score >= lowest[a, slot]) & (score <= searches.highest[a, slot])
                    found.append([a[inside] * slots + slot, score[inside], ids[part][b[inside]]])
                best = [np.concatenate(x) for x in zip(*found, strict=True)]
                first = _first(*best, searches.wanted)
                best = [x[first] for x in best]
                # A full window takes only what is as good as its last row.
                full = np.flatnonzero(np.bincount(best[0], minlength=lowest.size) == searches.wanted)
                ends = np.searchsorted(best[0], full, "right") - 1
                lowest.reshape(-1)[full] = best[1][ends]
        yield pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in best], ["window", "score", "row"])

    return run


def _filled(points: DataFrame, searches: Searches, starts: list[np.ndarray]) -> list[list[tuple[int, int]]]:
    """(score, id) of the first rows of each window, with thresholds lowered from one of the starts to the next."""
    slots = searches.lowest.shape[1]
    found: list[list[tuple[int, int]]] = [[] for _ in range(searches.lowest.size)]
    # An open window is one that can hold scores and isn't full yet.
    open_ = searches.lowest <= searches.highest
    never = np.iinfo(np.int64).max
    for start in starts:
        asked = np.flatnonzero(open_.any(1))
        if not len(asked):
            break
        threshold = np.maximum(np.ceil(start).astype(np.int64), searches.lowest)
        some = Searches(
            searches.vectors[asked], searches.labels[asked], np.where(open_, threshold, never)[asked], searches.highest[asked], searches.same_label, searches.wanted
        )
        place = Window.partitionBy("window").orderBy(F.col("score").desc(), "row")
        rows = points.mapInArrow(_search(some), "window bigint, score bigint, row bigint").withColumn("place", F.row_number().over(place))
        best = rows.where(F.col("place") <= searches.wanted).toPandas().sort_values(["window", "place"])
        hits: dict[int, list[tuple[int, int]]] = {}
        for window, score, row in zip(best["window"].tolist(), best["score"].tolist(), best["row"].tolist(), strict=True):
            hits.setdefault(int(asked[window // slots]) * slots + window % slots, []).append((score, row))
        for window, own in hits.items():
            found[window] = own
        full = np.array([len(x) >= searches.wanted for x in found]).reshape(open_.shape)
        open_ &= ~full & (threshold > searches.lowest)
    return found


def _block_results(points: DataFrame, block: list, longest: float, positives: int, negatives: int, least: int) -> list[tuple]:
    """For each search of a block: its number, its rows of the same label and the negatives by positive score."""
    vectors = np.stack([np.frombuffer(r["vector"], np.int64) for r in block])
    labels = np.array([r["label"] for r in block])
    # One row more than asked for, as an anchor finds itself.
    shape = (len(block), 1)
    highest = np.sqrt((vectors.astype(np.float64) ** 2).sum(1, keepdims=True)) * longest
    same = Searches(vectors, labels, np.zeros(shape, np.int64), np.full(shape, np.iinfo(np.int64).max), True, positives + 1)
    near = _filled(points, same, [highest * share for share in POSITIVE_STEPS])
    tops = np.full((len(block), positives + 1), -1, np.int64)
    for k, own in enumerate(near):
        scores = sorted({score for score, _ in own}, reverse=True)
        tops[k, : len(scores)] = scores
    lows = np.where(tops < 0, 0, -(-least * tops // 100))
    other = Searches(vectors, labels, lows, tops, False, negatives)
    hard = _filled(points, other, [tops * share for share in NEGATIVE_STEPS])
    results = []
    for k, row in enumerate(block):
        windows = {int(tops[k, s]): hard[k * tops.shape[1] + s] for s in range(tops.shape[1]) if tops[k, s] >= 0}
        results.append((row["search"], near[k], list(windows.items())))
    return results


def mine_negatives(
    rows: DataFrame, is_anchor: Column, positives: int = POSITIVES, negatives: int = NEGATIVES, least_percent: int = LEAST_PERCENT,
    id_column: str = "vec_id", label_column: str = "label", vector_column: str = "embedding",
) -> DataFrame:
    """One row per negative: anchor_id, positive_id, rank, negative_id, positive_score, negative_score.

    Ids and labels are whole numbers. is_anchor is a condition on the rows.
    """
    spark = rows.sparkSession
    vector = F.col("vector")
    usable = rows.select(
        F.col(id_column).cast("long").alias("id"), F.col(label_column).cast("long").alias("label"), F.col(vector_column).cast("array<double>").alias("vector"),
        F.coalesce(is_anchor, F.lit(False)).alias("anchor"),
    ).where(F.col("id").isNotNull() & F.col("label").isNotNull() & is_finite(vector))
    width = max(usable.agg(F.max(F.size("vector"))).first()[0] or 0, 1)

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = integer_matrix(batch.column(2), width)
            squares = (vectors.astype(np.float64) ** 2).sum(1)
            columns = [batch.column(0), batch.column(1), to_binary(vectors), batch.column(3), pa.array(np.sqrt(squares))]
            yield pa.RecordBatch.from_arrays(columns, ["id", "label", "vector", "anchor", "norm"])

    filled = F.concat(vector, F.array_repeat(F.lit(0.0), F.lit(width) - F.size(vector)))
    table = usable.withColumn("vector", filled).mapInArrow(encoded, "id bigint, label bigint, vector binary, anchor boolean, norm double")
    distinct = saved(table.groupBy("id", "label", "vector", "norm").agg(F.max("anchor").alias("anchor")), "vectors")
    copies = Window.partitionBy("label", "vector").orderBy("id")
    points = distinct.withColumn("copy", F.row_number().over(copies)).where(F.col("copy") <= max(positives + 1, negatives))
    points = saved(points.select("id", "label", "vector", "norm"), "searched-vectors")
    longest = points.agg(F.max("norm")).first()[0] or 0.0

    anchors = distinct.where("anchor").select("id", "label", "vector")
    searches = saved(anchors.select("label", "vector").distinct().withColumn("search", F.monotonically_increasing_id()), "searches")
    blocks = max(1, math.ceil(searches.count() / ANCHORS_PER_BLOCK))
    schema = "search bigint, near array<struct<score: bigint, id: bigint>>, hard array<struct<top: bigint, rows: array<struct<score: bigint, id: bigint>>>>"
    results = None
    for k in range(blocks):
        block = searches.where(F.pmod(F.xxhash64("search"), F.lit(blocks)) == k).collect()
        if block:
            part = saved(spark.createDataFrame(_block_results(points.drop("norm"), block, longest, positives, negatives, least_percent), schema), "negatives")
            results = part if results is None else results.union(part)
    if results is None:
        results = spark.createDataFrame([], schema)

    own = F.slice(F.filter("near", lambda p: p["id"] != F.col("id")), 1, positives)
    pairs = anchors.join(searches, ["label", "vector"]).select("search", "id").join(results, "search")
    pairs = pairs.select("id", "hard", F.explode(own).alias("p"))
    window = F.filter("hard", lambda w: w["top"] == F.col("p.score"))
    return pairs.select("id", "p", F.posexplode(F.get(window, F.lit(0))["rows"]).alias("place", "n")).select(
        F.col("id").alias("anchor_id"), F.col("p.id").alias("positive_id"), (F.col("place") + 1).alias("rank"), F.col("n.id").alias("negative_id"),
        F.col("p.score").alias("positive_score"), F.col("n.score").alias("negative_score"),
    )


def embedding_negatives(spark: SparkSession, folder: str) -> DataFrame:
    """Hard negatives of every hundredth embedding; a seventh of the labels are moved on by one, as if mislabelled."""
    rows = read_table(spark, folder, "embeddings")
    moved = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    return mine_negatives(rows.withColumn("label", moved), F.col("vec_id") % 100 == 0)

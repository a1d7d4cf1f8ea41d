"""Join of texts whose sets of word 5-grams are similar, by trees over count vectors.

A text's shingles are hashed into groups, and the number in each group makes it a point. Two
sets share at most the sum of the smaller coordinates of their points, which rules out most
pairs without looking at a shingle. The points that may be partners are packed in order of
size into leaves, each with the largest coordinates found in it, so that one sum rules out a
whole leaf. Pairs that pass are verified on their full shingle sets.

Points are only compared where a link is possible: similar sets share one of their smallest
shingle hashes. Sets of up to 60 shingles list as many as it takes to be certain; larger ones
list the 16 smallest, of which a pair at the default threshold shares none with a probability
of at most 0.25 ** 16. With listed=None all sets list as many as certainty takes, a quarter of
their shingles, which costs accordingly more. A list entry that very many texts share is split by size, and
then into blocks that are compared two by two, so no task meets all of its texts.

Equal sets are joined once, through one of them. Within a group of many similar texts not
every pair is verified: first each text with its closest one, then only pairs that the links
found so far do not connect already. No link between different groups is lost.

Null, empty and white texts have an empty set and link with nothing. Rows that repeat an id
are separate texts. Columns other than the id and the text are ignored.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ambulytics.llm.components import connected_components
from ambulytics.llm.tables import drop_rows, read_table, saved, small_batches, type_of
from ambulytics.llm.words import shingle_sets

THRESHOLD_PERCENT = 75
LISTED = 16
LEAF = 32
BLOCK = 4096
_CELLS = 1 << 24


def count_vector(shingles: np.ndarray) -> np.ndarray:
    """Number of shingles in each of 2**k groups, by the hash's low bits; k grows with the set."""
    groups = 32
    while groups * 2 <= len(shingles):
        groups *= 2
    while True:
        counts = np.bincount((shingles & np.uint64(groups - 1)).astype(np.int64), minlength=groups)
        if counts.max() < 256:
            return counts.astype(np.uint8)
        groups *= 2


def _listed(size: int, percent: int, most: int | None) -> int:
    """How many of a set's smallest hashes are compared with those of others."""
    certain = size - -(-percent * size // 100) + 1
    return certain if most is None else min(certain, most)


def _set_key(data: bytes) -> bytes | None:
    return hashlib.blake2b(data, digest_size=16).digest() if data else None


def _points(percent: int, most: int | None):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, 1):
            sizes, keys, smallest, vectors = [], [], [], []
            for found in shingle_sets(x.as_py() for x in batch.column(1)):
                data = found.tobytes()
                sizes.append(len(found))
                keys.append(_set_key(data))
                smallest.append(found[: _listed(len(found), percent, most)].view(np.int64) if data else [])
                vectors.append(count_vector(found).tobytes() if data else None)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes, pa.int64()), pa.array(keys, pa.binary()), pa.array(smallest, pa.list_(pa.int64())), pa.array(vectors, pa.binary())],
                ["id", "size", "set_key", "listed", "vector"],
            )

    return run


def possible_partners(
    sizes: np.ndarray, vectors: list[bytes], allowed, percent: int, closest_only: bool
) -> tuple[np.ndarray, np.ndarray]:
    """Index pairs of points, given in order of size, whose bound on the overlap reaches the threshold.

    allowed(i, j) masks pairs; closest_only keeps for each point the best pair with an earlier one.
    """
    width = min(map(len, vectors))
    points = np.stack([np.frombuffer(v, np.uint8).reshape(-1, width).sum(0, dtype=np.uint16) for v in vectors])
    if points.max(initial=0) < 256:
        points = points.astype(np.uint8)
    left, right = [], []
    for start in range(0, len(sizes), LEAF):
        leaf = points[start : start + LEAF]
        end = start + len(leaf)
        low = np.searchsorted(sizes, -(-percent * sizes[start] // 100))
        bound = np.minimum(points[low:end], leaf.max(0)).sum(1, dtype=np.uint32).astype(np.int64)
        near = low + np.flatnonzero((100 + percent) * bound >= percent * (sizes[low:end] + sizes[start]))
        inside = np.arange(start, end)
        best, partner = np.zeros(len(leaf)), np.full(len(leaf), -1)
        step = max(1, _CELLS // (LEAF * width))
        for at in range(0, len(near), step):
            i = near[at : at + step]
            shared = np.minimum(points[i][:, None], leaf[None]).sum(2, dtype=np.uint32).astype(np.int64)
            both = sizes[i][:, None] + sizes[inside][None]
            fits = ((100 + percent) * shared >= percent * both) & (i[:, None] < inside[None]) & allowed(i[:, None], inside[None])
            if closest_only:
                score = np.where(fits, shared / both, 0)
                row = score.argmax(0)
                top = score[row, np.arange(len(leaf))]
                partner = np.where(top > best, i[row], partner)
                best = np.maximum(best, top)
            else:
                x, y = np.nonzero(fits)
                left.append(i[x])
                right.append(inside[y])
        if closest_only:
            left.append(partner[partner >= 0])
            right.append(inside[partner >= 0])
    return np.concatenate(left), np.concatenate(right)


def _meet_here_first(lists: list[list[int]], i: np.ndarray, j: np.ndarray, token: int) -> np.ndarray:
    """Whether token is the smallest listed hash that both i and j have, so that a pair is given once."""
    if not len(i):
        return np.zeros(0, np.bool_)
    if max(map(len, lists)) > LISTED:
        sets = {k: set(lists[k]) for k in {*i.tolist(), *j.tolist()}}
        return np.array([min(sets[a] & sets[b]) == token for a, b in zip(i.tolist(), j.tolist(), strict=True)], np.bool_)
    table = np.full((len(lists), LISTED), token)
    for row, own in enumerate(lists):
        table[row, : len(own)] = own
    first = np.empty(len(i), np.int64)
    for at in range(0, len(i), 10_000):
        x, y = table[i[at : at + 10_000]], table[j[at : at + 10_000]]
        first[at : at + 10_000] = np.where((x[:, :, None] == y[:, None]).any(2), x, token).min(1)
    return first == token


def _partners_by_group(percent: int, closest_only: bool):
    """Rows arrive in order of group and size; a group may go on in the next batch."""

    def pairs(rows: pa.Table) -> Iterator[pa.RecordBatch]:
        column = {n: rows.column(n).to_numpy() for n in ("token", "band", "block_a", "block_b", "row", "size", "home", "block", "root")}
        vectors = rows.column("vector").to_pylist()
        lists = None if closest_only else rows.column("listed").to_pylist()
        key = np.stack([column[n] for n in ("token", "band", "block_a", "block_b")])
        starts = np.flatnonzero(np.concatenate(([True], (key[:, 1:] != key[:, :-1]).any(0)))).tolist()
        found: tuple[list, list] = ([], [])
        for start, end in zip(starts, [*starts[1:], rows.num_rows], strict=True):
            if end - start < 2:
                continue
            own = {n: v[start:end] for n, v in column.items()}
            across = own["block_a"][0] != own["block_b"][0]

            def allowed(i, j, own=own, across=across):
                fits = (own["home"][i] | own["home"][j]) & (own["root"][i] != own["root"][j])
                return fits & (own["block"][i] != own["block"][j]) if across else fits

            i, j = possible_partners(own["size"], vectors[start:end], allowed, percent, closest_only)
            if lists is not None:
                here = _meet_here_first(lists[start:end], i, j, own["token"][0])
                i, j = i[here], j[here]
            found[0].append(own["row"][i])
            found[1].append(own["row"][j])
        if found[0]:
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(x), pa.int64()) for x in found], ["a", "b"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest: list[pa.RecordBatch] = []
        for batch in batches:
            if not batch.num_rows:
                continue
            keys = [batch.column(n).to_numpy() for n in ("token", "band", "block_a", "block_b")]
            last = np.flatnonzero(np.any([k != k[-1] for k in keys], axis=0))
            cut = int(last[-1]) + 1 if len(last) else 0
            if cut or (rest and any(rest[-1].column(n)[-1] != batch.column(n)[0] for n in ("token", "band", "block_a", "block_b"))):
                yield from pairs(pa.Table.from_batches([*rest, batch.slice(0, cut)]))
                rest = []
            rest.append(batch.slice(cut))
        if rest:
            yield from pairs(pa.Table.from_batches(rest))

    return run


def _meetings(points: DataFrame, percent: int) -> DataFrame:
    """Points by listed hash, size band and pair of blocks; each row is a point where it may find partners."""
    band = F.floor(F.log(F.col("size").cast("double")) / float(np.log(100 / percent)) + 1e-9).cast("int")
    listed = points.select("row", "size", "listed", band.alias("own")).select("row", "size", "own", F.explode("listed").alias("token"))
    shared = listed.groupBy("token").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("token")
    # Partners differ in size by less than one band's width: each point also visits the band above its own.
    placed = listed.join(shared, "token").select(
        "row", "size", "token", "own", F.explode(F.array(F.col("own"), F.col("own") + 1)).alias("band")
    )
    crowd = placed.groupBy("token", "band").agg(
        F.count(F.lit(1)).alias("n"), F.max(F.col("own") == F.col("band")).alias("any_home")
    ).where("n > 1 and any_home")
    blocks = F.ceil(F.col("n") / BLOCK).cast("int")
    met = placed.join(crowd, ["token", "band"]).select(
        "row", "token", "band", (F.col("own") == F.col("band")).alias("home"),
        F.pmod(F.xxhash64("row"), blocks).cast("int").alias("block"),
        F.explode(F.sequence(F.lit(0), blocks - 1)).alias("other"),
    )
    return met.select(
        "row", "token", "band", "home", "block",
        F.least("block", "other").alias("block_a"), F.greatest("block", "other").alias("block_b"),
    )


def _candidates(meetings: DataFrame, points: DataFrame, roots: DataFrame | None, percent: int) -> DataFrame:
    known = points.select("row", "size", "vector", "listed")
    if roots is None:
        known = known.drop("listed").withColumn("root", F.col("row"))
    else:
        known = known.join(roots, known["row"] == roots["node"], "left").select(
            "row", "size", "vector", "listed", F.coalesce("root", "row").alias("root")
        )
    keys = ["token", "band", "block_a", "block_b"]
    return (
        meetings.join(known, "row")
        .repartition(*keys)
        .sortWithinPartitions(*keys, "size", "row")
        .mapInArrow(_partners_by_group(percent, roots is None), "a bigint, b bigint")
        .distinct()
    )


def _sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in small_batches(batches, 1):
        sets = [found.tobytes() for found in shingle_sets(x.as_py() for x in batch.column(1))]
        yield pa.RecordBatch.from_arrays([pa.array([_set_key(x) for x in sets], pa.binary()), pa.array(sets, pa.binary())], ["set_key", "shingles"])


def _similar(percent: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for x, y in zip(batch.column(2), batch.column(3), strict=True):
                x, y = (np.frombuffer(v.as_py(), np.uint64) for v in (x, y))
                shared = len(np.intersect1d(x, y, assume_unique=True))
                keep.append(100 * shared >= percent * (len(x) + len(y) - shared))
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1)], ["a", "b"]).filter(pa.array(keep, pa.bool_()))

    return run


def _verified(pairs: DataFrame, classes: DataFrame, texts: DataFrame, percent: int) -> DataFrame:
    """The pairs whose full sets reach the threshold. Only texts that occur in a pair are read for their sets."""
    needed = saved(
        pairs.select("a").union(pairs.select("b")).distinct().withColumnRenamed("a", "row")
        .join(classes, "row").select("row", "set_key", F.col("id").alias("first_id")),
        "texts-in-pairs",
    )
    chosen = saved(needed.select("first_id").distinct(), "ids-in-pairs")
    sets = texts.join(chosen, texts["id"].eqNullSafe(chosen["first_id"]), "left_semi").mapInArrow(_sets, "set_key binary, shingles binary")
    sets = saved(needed.join(sets, "set_key").dropDuplicates(["row"]).select("row", "shingles"), "sets-in-pairs")
    return (
        pairs.join(sets.toDF("a", "set_a"), "a").join(sets.toDF("b", "set_b"), "b")
        .select("a", "b", "set_a", "set_b").mapInArrow(_similar(percent), "a bigint, b bigint")
    )


def similarity_groups(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", percent: int = THRESHOLD_PERCENT,
    listed: int | None = LISTED,
) -> DataFrame:
    """One row per document: id, n_shingles, component_id, n_equal.

    component_id is the smallest id reachable by links, n_equal the number of documents with
    the same set. Two documents link when 100 * shared >= percent * united shingles. listed is the
    most hashes that a large set lists, None for no limit and no link missed.
    """
    schema = f"id {type_of(docs, id_column)}, size bigint, set_key binary, listed array<bigint>, vector binary"
    texts = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    rows = saved(texts.mapInArrow(_points(percent, listed), schema).withColumn("row", F.monotonically_increasing_id()), "points")
    classes = saved(
        rows.where("size > 0").groupBy("set_key").agg(F.min("row").alias("row"), F.min("id").alias("id"), F.count(F.lit(1)).alias("n_equal")),
        "equal-sets",
    )
    points = rows.join(classes.select("row"), "row", "left_semi")
    light = saved(points.select("row", "size", "listed", "vector"), "distinct-points")
    meetings = saved(_meetings(light, percent), "meetings")
    pairs = saved(_candidates(meetings, light, None, percent), "closest-pairs")
    links = saved(_verified(pairs, classes, texts, percent), "closest-links")
    roots = connected_components(links)
    more = saved(_candidates(meetings, light, roots, percent), "open-pairs")
    # Saved first, as a task that runs two Python functions in a row keeps two Python workers, each with its own memory.
    rest = saved(_verified(more, classes, texts, percent), "open-links")
    roots = connected_components(links.union(rest))
    classes = classes.join(roots, classes["row"] == roots["node"], "left").withColumn("root", F.coalesce("root", "row"))
    smallest = classes.groupBy("root").agg(F.min("id").alias("component_id"))
    labels = classes.join(smallest, "root").select("set_key", "component_id", "n_equal")
    return rows.select("id", "size", "set_key").join(labels, "set_key", "left").select(
        "id",
        F.col("size").alias("n_shingles"),
        F.coalesce("component_id", "id").alias("component_id"),
        F.coalesce("n_equal", F.lit(1)).alias("n_equal"),
    )


def near_duplicate_report(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the smallest id of its group of similar documents."""
    return similarity_groups(read_table(spark, folder, "documents")).withColumnRenamed("id", "doc_id")


def drop_similar_texts(docs: DataFrame) -> DataFrame:
    """The documents with one of each group of similar ones, that with the smallest id."""
    return drop_rows(docs, lambda rows: similarity_groups(rows).where("id <> component_id").select(F.col("id").alias("doc_id")))

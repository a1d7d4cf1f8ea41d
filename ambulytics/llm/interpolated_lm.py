"""Texts scored by a bigram model with deleted interpolation.

The probability of a word mixes its share after the word before it, its share of all words and
an even share. The mixture weights depend on how often the word before was seen, in powers of
two, and are learned by expectation-maximisation on held-out counts: each training
occurrence is judged by the counts of all others.

Texts become blocks of about a million tokens. A block lists its distinct words and bigrams
once, with their counts, for the task that adds up a share of all of them, and gets back the
totals. So the model is as large as the corpus asks for and never stands in one place, and
the texts themselves are not shuffled.

Tokens are words as in `words`, then one end per text, which also stands before the first word.
Null texts count as empty, and consist of the end. Rows that repeat an id are scored one by one;
a null id counts as training. With no training text all words are unknown.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ambulytics.llm.tables import read_table, saved, type_of
from ambulytics.llm.words import mix, ngram_hashes, word_hashes

BLOCK_TOKENS = 1 << 20
SHARD_TOKENS = 2 << 20
BASE_SMOOTHING = 0.1
STEPS = 60
_END = mix(np.array([1], np.uint64))
_GRID = 4.0
#: Bytes of a bigram's hash that are left out within a shard; the other five and the shard tell bigrams apart.
SPARED = {1: 0, 2: 3}
SLICE_TOKENS = 1 << 17
_BLOCK = "docs array<bigint>, held array<boolean>, sizes array<int>, tokens binary, words binary"


def packed(values: np.ndarray, spared: int = 0) -> bytes:
    """Numbers byte by byte, lowest bytes first and behind the number of bytes, without highest bytes that are all zero.

    Equal bytes lie together and compress well. The spared lowest bytes are left out.
    """
    planes = values.view(np.uint8).reshape(len(values), values.itemsize).T[spared:]
    used = 1 + max((k for k, plane in enumerate(planes) if plane.any()), default=0)
    return bytes([used]) + np.ascontiguousarray(planes[:used]).tobytes()


def unpacked(data: bytes, kind: type, spared: int = 0) -> np.ndarray:
    """The numbers of ``packed``, with zeros for the spared bytes."""
    kept = np.frombuffer(data, np.uint8, offset=1).reshape(data[0], -1)
    values = np.zeros((kept.shape[1], np.dtype(kind).itemsize), np.uint8)
    values[:, spared : spared + data[0]] = kept.T
    return values.view(kind).ravel()


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    """The rows of batches one by one, as each holds a whole block."""
    for batch in batches:
        for k in range(batch.num_rows):
            yield batch.slice(k, 1).to_pylist()[0]


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Parts of texts, each behind the token that precedes it, as positions in the block's distinct words."""
    parts: list[tuple[int, bool, np.ndarray]] = []
    size = 0

    def made() -> pa.RecordBatch:
        words, tokens = np.unique(np.concatenate([p[2] for p in parts]), return_inverse=True)
        return pa.RecordBatch.from_arrays([
            pa.array([[p[0] for p in parts]], pa.list_(pa.int64())), pa.array([[p[1] for p in parts]], pa.list_(pa.bool_())),
            pa.array([[len(p[2]) for p in parts]], pa.list_(pa.int32())),
            pa.array([packed(tokens.astype(np.uint32))], pa.binary()), pa.array([words.tobytes()], pa.binary()),
        ], ["docs", "held", "sizes", "tokens", "words"])

    for batch in batches:
        docs, held = (batch.column(k).to_pylist() for k in (0, 1))
        for first, counts, hashes in word_hashes(x.as_py() for x in batch.column(2)):
            at = 0
            for row, count in enumerate(counts.tolist(), first):
                text = np.concatenate((_END, hashes[at : at + count], _END))
                at += count
                for start in range(0, len(text) - 1, BLOCK_TOKENS):
                    part = text[start : start + BLOCK_TOKENS + 1]
                    parts.append((docs[row], held[row], part))
                    size += len(part)
                    if size >= BLOCK_TOKENS:
                        yield made()
                        parts, size = [], 0
    if parts:
        yield made()


def _keys(tokens: np.ndarray, words: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct bigrams of a block, and for each token but the parts' first ones the position of its bigram."""
    pairs = tokens[:-1].astype(np.uint64) * np.uint64(len(words)) + tokens[1:]
    pairs, at = np.unique(pairs[~first[1:]], return_inverse=True)
    both = np.stack([words[(pairs // np.uint64(len(words))).astype(np.int64)], words[(pairs % np.uint64(len(words))).astype(np.int64)]], 1)
    return ngram_hashes(both.ravel(), 2)[::2], at


def _layout(row: dict) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    tokens, words = unpacked(row["tokens"], np.uint32), np.frombuffer(row["words"], np.uint64)
    sizes = np.array(row["sizes"])
    first = np.zeros(len(tokens), np.bool_)
    first[np.cumsum(sizes) - sizes] = True
    return tokens, words, first, np.repeat(np.array(row["held"], np.bool_), sizes)


def _by_shard(keys: np.ndarray, shards: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Order of keys by shard, the shards that occur, and where each begins and ends in that order."""
    shard = (keys % np.uint64(shards)).astype(np.int64)
    order = np.argsort(shard, kind="stable")
    present, starts = np.unique(shard[order], return_index=True)
    return order, present, np.append(starts, len(keys))


def _requests(shards: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in _rows(batches):
            tokens, words, first, held = _layout(row)
            pairs, at = _keys(tokens, words, first)
            trained = ~held[~first]
            for order, keys, where in ((1, words, tokens[~first]), (2, pairs, at)):
                counts = np.bincount(where[trained], minlength=len(keys))
                by, present, bounds = _by_shard(keys, shards)
                keys, counts = keys[by], counts[by].astype(np.uint32)
                parts = list(zip(bounds, bounds[1:], strict=False))
                yield pa.RecordBatch.from_arrays([
                    pa.array([row["block"]] * len(present), pa.int64()), pa.array([order] * len(present), pa.int32()), pa.array(present, pa.int64()),
                    pa.array([packed(keys[a:b], SPARED[order]) for a, b in parts], pa.binary()),
                    pa.array([packed(counts[a:b]) for a, b in parts], pa.binary()),
                ], ["block", "order", "shard", "keys", "counts"])

    return run


def _totals(group: pa.Table) -> pa.Table:
    """The counts of one shard's keys over all blocks, in each block's order."""
    spared = SPARED[group.column("order")[0].as_py()]
    keys = [unpacked(x, np.uint64, spared) for x in group.column("keys").to_pylist()]
    counts = np.concatenate([unpacked(x, np.uint32) for x in group.column("counts").to_pylist()])
    known, at = np.unique(np.concatenate(keys), return_inverse=True)
    total = np.bincount(at, counts, len(known))
    answer = total.astype(np.uint64)[at]
    ends = np.cumsum([len(k) for k in keys])
    once = np.zeros(len(keys))
    once[0] = 1
    return pa.table({
        "block": group.column("block"), "order": group.column("order"), "shard": group.column("shard"),
        "totals": pa.array([packed(answer[e - len(k) : e]) for e, k in zip(ends, keys, strict=True)], pa.binary()),
        "n": once * total.sum(), "distinct": once * (total > 0).sum(),
    })


def _counted(shards: int):
    """Training counts of each token, those before the parts included, and of each bigram."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in _rows(batches):
            tokens, words, first, _ = _layout(row)
            pairs, at = _keys(tokens, words, first)
            found = {}
            for order, keys in ((1, words), (2, pairs)):
                answers = sorted((a["shard"], a["totals"]) for a in row["answers"] if a["order"] == order)
                found[order] = np.empty(len(keys), np.uint64)
                found[order][_by_shard(keys, shards)[0]] = np.concatenate([unpacked(a, np.uint64) for _, a in answers])
            yield pa.RecordBatch.from_arrays([
                pa.array([row["docs"]], pa.list_(pa.int64())), pa.array([row["held"]], pa.list_(pa.bool_())), pa.array([row["sizes"]], pa.list_(pa.int32())),
                pa.array([packed(found[1][tokens])], pa.binary()), pa.array([packed(found[2][at])], pa.binary()),
            ], ["docs", "held", "sizes", "seen", "pairs"])

    return run


def _token_slices(row: dict) -> Iterator[tuple[slice, np.ndarray, np.ndarray, np.ndarray]]:
    """Places of a block's scored tokens, some at a time, with the counts of the word, of its bigram and of the word before."""
    seen, pairs = unpacked(row["seen"], np.uint64), unpacked(row["pairs"], np.uint64)
    sizes = np.array(row["sizes"])
    scored = np.ones(len(seen), np.bool_)
    scored[np.cumsum(sizes) - sizes] = False
    at = np.flatnonzero(scored)
    for start in range(0, len(at), SLICE_TOKENS):
        part = slice(start, start + SLICE_TOKENS)
        yield part, seen[at[part]], pairs[part], seen[at[part] - 1]


def _shares(word, pair, context, n: float, distinct: float, left_out: int = 0):
    """Weight bucket and the bigram, unigram and even shares of tokens, without left_out occurrences."""
    context = np.maximum(context.astype(np.float64) - left_out, 0)
    pair = np.maximum(pair.astype(np.float64) - left_out, 0)
    word = np.maximum(word.astype(np.float64) - left_out, 0)
    bucket = np.where(context > 0, 1 + np.floor(np.log2(np.maximum(context, 1))), 0).astype(np.int64)
    return bucket, pair / np.maximum(context, 1), word / max(n - left_out, 1), 1 / (distinct + 1)


def _cells(n: float, distinct: float):
    """Training tokens by bucket and, on a logarithmic grid, their shares when they are left out."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in _rows(batches):
            trained = ~np.repeat(np.array(row["held"], np.bool_), np.array(row["sizes"]) - 1)
            for part, *counts in _token_slices(row):
                word, pair, context = (c[trained[part]] for c in counts)
                bucket, p2, p1, even = _shares(word, pair, context, n, distinct, 1)
                with np.errstate(divide="ignore"):
                    levels = [np.where(p > 0, np.maximum(np.round(_GRID * np.log2(p / even)), -499), -500).astype(np.int64) + 500 for p in (p2, p1)]
                cell, at = np.unique((bucket * 1000 + levels[0]) * 1000 + levels[1], return_inverse=True)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(cell), *[pa.array(np.bincount(at, w, len(cell)).astype(np.float64)) for w in (None, p2, p1)]], ["cell", "n", "p2", "p1"]
                )

    return run


def learn_weights(bucket: np.ndarray, n: np.ndarray, shares: np.ndarray, steps: int = STEPS) -> np.ndarray:
    """Mixture weights per bucket that make n tokens with these shares (n x 3) most likely."""
    weights = np.full((65, 3), 1 / 3)
    for _ in range(steps):
        part = weights[bucket] * shares
        part *= (n / part.sum(1))[:, None]
        sums = np.stack([np.bincount(bucket, part[:, k], 65) for k in range(3)], 1) + 1e-3
        weights = sums / sums.sum(1, keepdims=True)
    weights[0, 0] = 0  # nothing is known to follow a word that was never seen
    return weights / weights.sum(1, keepdims=True)


def _scores(weights: np.ndarray, n: float, distinct: float):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in _rows(batches):
            sizes = np.array(row["sizes"]) - 1
            columns = np.empty((3, sizes.sum()))
            for part, word, pair, context in _token_slices(row):
                bucket, p2, p1, even = _shares(word, pair, context, n, distinct)
                own = weights[bucket]
                columns[0, part] = word > 0
                columns[1, part] = np.log10((word.astype(np.float64) + BASE_SMOOTHING) / (n + BASE_SMOOTHING * (distinct + 1)))
                columns[2, part] = np.log10(own[:, 0] * p2 + own[:, 1] * p1 + own[:, 2] * even)
            sums = np.add.reduceat(columns, np.cumsum(sizes) - sizes, 1)
            yield pa.RecordBatch.from_arrays([
                pa.array(row["docs"], pa.int64()), pa.array(sizes), pa.array(sums[0].astype(np.int64)), pa.array(sums[1]), pa.array(sums[2]),
            ], ["doc", "n_tokens", "n_known", "base_score", "score"])

    return run


def score_texts(docs: DataFrame, held_out: Column, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per document: id, held_out, n_tokens, n_known, train_tokens, base_score, score (log10).

    The model learns from the documents for which held_out is not true.
    """
    rows = docs.select(
        F.col(id_column).alias("id"), F.coalesce(held_out, F.lit(False)).alias("held_out"), F.col(text_column).alias("text")
    )

    def numbered(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        at = TaskContext.get().partitionId() << 40
        ids: list[pa.RecordBatch] = []

        def with_numbers() -> Iterator[pa.RecordBatch]:
            nonlocal at
            for batch in batches:
                docs = pa.array(np.arange(at, at + batch.num_rows))
                at += batch.num_rows
                ids.append(pa.RecordBatch.from_arrays([docs, batch.column(0), batch.column(1)], ["doc", "id", "held_out"]))
                yield pa.RecordBatch.from_arrays([docs, batch.column(1), batch.column(2)], ["doc", "held_out", "text"])

        for block in _blocks(with_numbers()):
            names = pa.Table.from_batches(ids).to_pylist() if ids else []
            ids.clear()
            kind = pa.list_(pa.struct([("doc", pa.int64()), ("id", rows_id), ("held_out", pa.bool_())]))
            yield pa.RecordBatch.from_arrays([*block.columns, pa.array([names], kind)], [*block.schema.names, "names"])

    from pyspark.sql.pandas.types import to_arrow_type

    rows_id = to_arrow_type(rows.schema["id"].dataType)
    names_type = f"array<struct<doc: bigint, id: {type_of(docs, id_column)}, held_out: boolean>>"
    blocks = saved(
        rows.mapInArrow(numbered, f"{_BLOCK}, names {names_type}").withColumn("block", F.monotonically_increasing_id()), "token-blocks"
    )
    tokens = F.aggregate("sizes", F.lit(0).cast("long"), lambda total, n: total + n)
    count, size = blocks.agg(F.count(F.lit(1)), F.sum(tokens)).first()
    shards = max(1, math.ceil((size or 0) / SHARD_TOKENS))
    # Blocks are large rows, so a task gets two of them on average, however many there are.
    tasks = max(1, math.ceil(count / 2))
    content = blocks.select("block", "docs", "held", "sizes", "tokens", "words")
    answers = saved(
        content.mapInArrow(_requests(shards), "block bigint, order int, shard bigint, keys binary, counts binary")
        .groupBy("order", "shard")
        .applyInArrow(_totals, "block bigint, order int, shard bigint, totals binary, n double, distinct double"),
        "ngram-totals",
    )
    n, distinct = (x or 0.0 for x in answers.where("order = 1").agg(F.sum("n"), F.sum("distinct")).first())
    listed = answers.repartition(tasks, "block").groupBy("block").agg(F.collect_list(F.struct("order", "shard", "totals")).alias("answers"))
    counted = saved(
        content.repartition(tasks, "block").join(listed, "block").mapInArrow(
            _counted(shards), "docs array<bigint>, held array<boolean>, sizes array<int>, seen binary, pairs binary"
        ),
        "token-counts",
    )
    cells = (
        counted.mapInArrow(_cells(n, distinct), "cell bigint, n double, p2 double, p1 double")
        .groupBy("cell").agg(F.sum("n").alias("n"), F.sum("p2").alias("p2"), F.sum("p1").alias("p1")).orderBy("cell").toPandas()
    )
    seen = cells["n"].to_numpy(np.float64)
    shares = np.stack([cells["p2"] / seen, cells["p1"] / seen, np.full(len(seen), 1 / (distinct + 1))], 1)
    weights = learn_weights((cells["cell"] // 1_000_000).to_numpy(np.int64), seen, shares)
    sums = [F.sum(c).alias(c) for c in ("n_tokens", "n_known", "base_score", "score")]
    scores = counted.mapInArrow(
        _scores(weights, n, distinct), "doc bigint, n_tokens bigint, n_known bigint, base_score double, score double"
    ).groupBy("doc").agg(*sums)
    return blocks.select(F.inline("names")).join(scores, "doc").select(
        "id", "held_out", "n_tokens", "n_known", F.lit(int(n)).cast("long").alias("train_tokens"), "base_score", "score"
    )


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Every document scored by a model of nine tenths of them; the rest are held out by a checksum of the id."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 10 == 0
    return score_texts(read_table(spark, folder, "documents"), held_out).withColumnRenamed("id", "doc_id")

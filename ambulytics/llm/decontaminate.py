"""Search for benchmark items inside documents, by MinHash sketches partitioned by size.

An item counts as contained when a document holds at least three quarters of the item's
distinct word 5-grams. A fixed-length sketch of a long document would not show a
passage of twenty words, so the sketch is taken of the item: its smallest shingle hashes, as
many as its size requires for every document that contains the item to hold one of them. The
sketches are partitioned by item size, and a document is only compared with partitions whose
items it is large enough to contain. What the sketches find is verified by counting the
item's shingles in the document exactly.

Items are searched in blocks of bounded size, so any number of them can be used: each block
is sent to the tasks and all documents pass by it once. Documents are never shuffled.

An item of fewer than five words is one shingle, its whole word sequence, and is found where
a document has these words in a row. Null or empty items and documents match nothing. Rows
that repeat an id are searched one by one; items that repeat an id or a text are each reported.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ambulytics.llm.tables import drop_rows, read_table, saved, small_batches, type_of
from ambulytics.llm.words import SHINGLE_WORDS, ngram_hashes, shingle_sets, word_hashes

CONTAINED_PERCENT = 75
BLOCK_SHINGLES = 2_000_000


class SketchPartition:
    """Items of one shingle length whose set sizes lie within a factor of two."""

    def __init__(self, items: list[tuple[int, np.ndarray]], percent: int):
        self.smallest = min(-(-percent * len(s) // 100) for _, s in items)
        marks, owners = [], []
        for number, shingles in items:
            sketch = shingles[: len(shingles) - -(-percent * len(shingles) // 100) + 1]
            marks.append(sketch)
            owners.append(np.full(len(sketch), number))
        marks, owners = np.concatenate(marks), np.concatenate(owners)
        order = np.argsort(marks, kind="stable")
        self.marks, self.owners = marks[order], owners[order]
        # Most shingles of a document are ruled out by their low bits alone.
        self.bits = 1 << max(10, int(len(marks) * 32).bit_length())
        self.seen = np.zeros(self.bits, np.bool_)
        self.seen[(self.marks & np.uint64(self.bits - 1)).astype(np.int64)] = True

    def find(self, shingles: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Positions in shingles that lie in a sketch, and the items these sketches belong to."""
        at = np.flatnonzero(self.seen[(shingles & np.uint64(self.bits - 1)).astype(np.int64)])
        low = np.searchsorted(self.marks, shingles[at], "left")
        times = np.searchsorted(self.marks, shingles[at], "right") - low
        first = np.repeat(low - np.cumsum(times) + times, times)
        return np.repeat(at, times), self.owners[first + np.arange(times.sum())]


def build_partitions(items: list[tuple[int, np.ndarray]], percent: int) -> dict[int, list[SketchPartition]]:
    """Sketch partitions by shingle length in words. items: words of a shingle and the set, by item number."""
    groups: dict[tuple[int, int], list] = defaultdict(list)
    for number, (length, shingles) in enumerate(items):
        if len(shingles):
            groups[length, len(shingles).bit_length()].append((number, shingles))
    found: dict[int, list[SketchPartition]] = defaultdict(list)
    for (length, _), members in sorted(groups.items()):
        found[length].append(SketchPartition(members, percent))
    return dict(found)


def _search(items, percent: int):
    """items: broadcast list of (shingle length, set as bytes)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sets = [(n, np.frombuffer(s, np.uint64)) for n, s in items.value]
        partitions = build_partitions(sets, percent)
        for batch in small_batches(batches, 1):
            rows, numbers, shares = [], [], []
            for first, counts, hashes in word_hashes(x.as_py() for x in batch.column(1)):
                ends = np.cumsum(counts)
                for length, group in partitions.items():
                    shingles = ngram_hashes(hashes, length)
                    text = np.searchsorted(ends, np.arange(len(shingles)), "right")
                    inside = np.arange(len(shingles)) + length <= ends[text]
                    pairs = set()
                    for partition in group:
                        at, item = partition.find(shingles)
                        fits = inside[at] & (counts[text[at]] - length + 1 >= partition.smallest)
                        pairs.update(zip(text[at[fits]].tolist(), item[fits].tolist(), strict=True))
                    for t, item in sorted(pairs):
                        own = shingles[ends[t] - counts[t] : ends[t] - length + 1]
                        shared = int(np.isin(sets[item][1], own).sum())
                        if 100 * shared >= percent * len(sets[item][1]):
                            rows.append(first + t)
                            numbers.append(item)
                            shares.append(shared / len(sets[item][1]))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(rows, pa.int64())), pa.array(numbers, pa.int32()), pa.array(shares, pa.float64())],
                ["id", "number", "containment"],
            )

    return run


def _item_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = [x.as_py() for x in batch.column(1)]
        lengths = [min(int(n), SHINGLE_WORDS) for _, counts, _ in word_hashes(texts) for n in counts]
        # A one-row text shorter than a shingle is hashed over its own length.
        sets = [s.tobytes() for s in shingle_sets(texts)]
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array(lengths, pa.int32()), pa.array(sets, pa.binary())], ["item", "words", "shingles"]
        )


def contained_items(
    docs: DataFrame,
    items: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    item_column: str = "item_id",
    item_text_column: str = "text",
    percent: int = CONTAINED_PERCENT,
) -> DataFrame:
    """One row per document and item found in it: id, item, containment (share of the item's shingles)."""
    spark = docs.sparkSession
    sets = saved(
        items.select(item_column, item_text_column)
        .mapInArrow(_item_sets, f"item {type_of(items, item_column)}, words int, shingles binary")
        .where("words > 0"),
        "item-shingles",
    )
    texts = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    schema = f"id {type_of(docs, id_column)}, number int, containment double"
    total = sets.agg(F.sum(F.length("shingles") / 8)).first()[0] or 0
    blocks = int(total // BLOCK_SHINGLES) + 1
    found = []
    for block in range(blocks):
        own = sets.where(F.pmod(F.xxhash64("shingles", "item"), F.lit(blocks)) == block).collect()
        if not own and block:
            continue
        sent = spark.sparkContext.broadcast([(r["words"], bytes(r["shingles"])) for r in own])
        names = spark.createDataFrame([(k, r["item"]) for k, r in enumerate(own)], f"number int, item {type_of(items, item_column)}")
        hits = texts.mapInArrow(_search(sent, percent), schema)
        found.append(hits.join(F.broadcast(names), "number").select("id", "item", "containment"))
    return reduce(DataFrame.union, found)


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every benchmark item found in a document: doc_id, item_id, containment."""
    docs, items = read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark")
    return contained_items(docs, items).toDF("doc_id", "item_id", "containment")


def drop_contaminated(docs: DataFrame, items: DataFrame) -> DataFrame:
    """The documents that contain no benchmark item."""
    return drop_rows(docs, lambda rows: saved(contained_items(rows, items).select(F.col("id").alias("doc_id")).distinct(), "contaminated"))

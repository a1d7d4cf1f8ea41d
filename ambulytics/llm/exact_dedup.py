"""Exact deduplication of texts by recipes of content-defined chunks.

Every text, without its ASCII white space, is cut into chunks where its own content says so:
after each place whose last eight bytes hash to a value with twelve leading zero bits. Equal
texts are cut alike, and so are equal passages of different texts. Only chunk digests leave
the task that read a text: the distinct SHA-256 digests get short identifiers, each
standing for exactly one digest, and texts are equal when their ordered identifier lists are.
A long document is read once and never shuffled.

Null texts count as empty; empty texts equal each other. Rows that repeat an id are separate
copies. Columns other than the id and the text are ignored.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ambulytics.llm.tables import drop_rows, read_table, saved, small_batches, type_of

WHITE_SPACE = b" \t\n\x0b\x0c\r"
MIN_CHUNK = 1 << 10
MAX_CHUNK = 1 << 16
_CUT_BITS = 12
_SCAN_BYTES = 1 << 20


def chunk_ends(data: bytes) -> list[int]:
    """End of each chunk of data; the last is its length, and empty data is one empty chunk."""
    ends, last = [], 0
    for at in range(0, max(len(data) - 7, 0), _SCAN_BYTES):
        count = min(_SCAN_BYTES, len(data) - 7 - at)
        windows = np.ndarray((count,), "<u8", data, at, (1,))
        cuts = np.flatnonzero((windows * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - _CUT_BITS) == 0)
        for cut in (cuts + at + 8).tolist():
            while cut - last > MAX_CHUNK:
                last += MAX_CHUNK
                ends.append(last)
            if cut - last >= MIN_CHUNK:
                ends.append(cut)
                last = cut
    while len(data) - last > MAX_CHUNK:
        last += MAX_CHUNK
        ends.append(last)
    if last < len(data) or not ends:
        ends.append(len(data))
    return ends


def _recipes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in small_batches(batches, 1):
        lengths, digests, chunks = [], [], []
        for text in batch.column(1):
            text = text.as_py() or ""
            data = text.encode("utf-8", "surrogatepass").translate(None, WHITE_SPACE)
            lengths.append(len(text))
            digests.append(hashlib.sha256(data).hexdigest())
            start, own = 0, []
            for end in chunk_ends(data):
                own.append(hashlib.sha256(data[start:end]).digest())
                start = end
            chunks.append(own)
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array(lengths, pa.int64()), pa.array(digests, pa.string()), pa.array(chunks, pa.list_(pa.binary()))],
            ["id", "n_chars", "text_sha256", "chunks"],
        )


def equal_text_groups(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per document: id, keep_id, group_size, kept, text_sha256, n_chunks.

    Of each group of equal texts one row is kept: the one with the most code points, then the
    smallest id (nulls last), then any one of rows that still tie.
    """
    schema = f"id {type_of(docs, id_column)}, n_chars bigint, text_sha256 string, chunks array<binary>"
    texts = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    rows = saved(
        texts.mapInArrow(_recipes, schema).withColumn("row", F.monotonically_increasing_id()), "chunk-digests"
    )
    pieces = rows.select("row", F.posexplode("chunks").alias("position", "digest"))
    known = saved(
        pieces.select("digest").distinct().withColumn("chunk", F.monotonically_increasing_id()), "chunk-ids"
    )
    recipes = (
        pieces.join(known, "digest")
        .groupBy("row")
        .agg(F.array_sort(F.collect_list(F.struct("position", "chunk"))).alias("recipe"))
        .select("row", F.col("recipe.chunk").alias("recipe"))
    )
    listed = saved(rows.drop("chunks").join(recipes, "row"), "recipes")
    best = F.min(F.struct(-F.col("n_chars"), F.col("id").isNull(), "id", "row"))
    # Saved on their own, so that the join can spread the rows of a very common text over several tasks.
    groups = saved(
        listed.groupBy("recipe").agg(best.alias("best"), F.count(F.lit(1)).alias("group_size")).where("group_size > 1"), "equal-texts"
    )
    single = F.col("group_size").isNull()
    return listed.join(groups, "recipe", "left").select(
        "id",
        F.when(single, F.col("id")).otherwise(F.col("best.id")).alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).alias("group_size"),
        (single | (F.col("row") == F.col("best.row"))).alias("kept"),
        "text_sha256",
        F.size("recipe").alias("n_chunks"),
    )


def exact_dedup_report(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the equal document that stays in its place."""
    return equal_text_groups(read_table(spark, folder, "documents")).withColumnRenamed("id", "doc_id")


def drop_equal_texts(docs: DataFrame) -> DataFrame:
    """The documents without those whose text equals that of a kept one."""
    return drop_rows(docs, lambda rows: equal_text_groups(rows).where("not kept").select(F.col("id").alias("doc_id")))

"""Packing of tokenized documents into training sequences of fixed capacity, by best-two-fit.

A sequence is filled greedily with the longest document that still fits. Then its smallest
document is replaced by two unpacked ones wherever these fill the gap it leaves more tightly.
Only lengths matter to the choice, so it is made on the number of documents of each
length, a table no longer than the capacity: each pattern of lengths is used for as many
sequences as the counts allow. The documents then take their places in parallel, by their
rank among those of equal length.

Documents are tokenized whole and end with one closing token; only those longer than a
sequence are cut. Null texts count as empty and consist of the closing token. Rows that repeat
an id are packed as separate documents. Columns besides id and text are ignored.
"""

from __future__ import annotations

import os
import string
from collections import Counter
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ambulytics.llm.tables import read_table, saved, small_batches, type_of

CAPACITY = 2048
END_ID = 0
TOKENIZER_FILE = "word_bpe_49k.json"
#: Words that are remembered, at about 50 bytes each.
CACHED_WORDS = 400_000
#: Words that are tokenized in one call, so that what the tokenizer returns about them stays small.
WORDS_A_CALL = 10_000
#: Words of ASCII letters and the composed Latin letters up to U+024F, but the dotted capital I, which lower case takes apart.
LATIN_WORD = "^[A-Za-z\u00c0-\u00d6\u00d8-\u00f6\u00f8-\u012f\u0131-\u024f]+$"


def _bytes_in(characters: bytes) -> np.ndarray:
    """For each byte, whether it is one of the characters."""
    return np.isin(np.arange(256), list(characters))


CAPITAL, LETTER = _bytes_in(string.ascii_uppercase.encode()), _bytes_in(string.ascii_letters.encode())
SPACE = _bytes_in(b" \t\n\v\f\r")
#: Punctuation that follows words and is in no special token such as <|endoftext|>.
CLOSING = _bytes_in(b".,;:!?\")")


def split_words(texts: list[str | None]) -> pa.Array:
    """The words of each text, with punctuation after an ASCII letter apart and the first letter in lower case.

    Both leave the token ids as they are and make for fewer different words. A capital before a combining
    mark stays, as the two may be composed only in lower case.
    """
    encoded = [(t or "").encode("utf-8", "replace") for t in texts]
    ends = np.cumsum([0, *map(len, encoded)])
    data = np.frombuffer(b" " + b"".join(encoded) + b" ", np.uint8)
    before, own, after = data[:-2], data[1:-1], data[2:]
    plain = own + 32 * (CAPITAL[own] & SPACE[before] & (after < 0xCC)).astype(np.uint8)
    cuts = np.flatnonzero(LETTER[before] & CLOSING[own])
    offsets = ends + np.searchsorted(cuts, ends)
    spaced = np.insert(plain, cuts, ord(" "))
    return pc.ascii_split_whitespace(pa.LargeStringArray.from_buffers(len(texts), pa.py_buffer(offsets), pa.py_buffer(spaced)))


class WordTokenizer:
    """Token ids of texts, for tokenizers that compose and lower-case texts, drop white space and so treat each word alone.

    Each different word is tokenized once and remembered. When there are more than CACHED_WORDS, those
    that came up in one batch only are forgotten, or all, if that does not make room.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.normalizer = self.tokenizer.normalizer
        vocabulary = self.tokenizer.get_vocab()
        self.ends_word = np.zeros(max(vocabulary.values()) + 1, np.bool_)
        self.ends_word[[k for t, k in vocabulary.items() if t.endswith("</w>")]] = True
        self._keep(None)

    def _keep(self, chosen: np.ndarray | None) -> None:
        """Forget all words but the chosen ones."""
        if chosen is None:
            self.words, self.again = pa.array([], pa.large_string()), np.zeros(0, np.bool_)
            self.starts, self.lengths, self.known = np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, "<u4")
        else:
            self.known = self._joined(chosen)
            self.words, self.lengths = self.words.take(pa.array(chosen)), self.lengths[chosen]
            self.starts, self.again = np.cumsum(self.lengths) - self.lengths, np.zeros(len(chosen), np.bool_)

    def _joined(self, words: np.ndarray) -> np.ndarray:
        """Ids of remembered words, given by their numbers, one after another."""
        lengths = self.lengths[words]
        first = np.cumsum(lengths) - lengths
        return self.known[np.repeat(self.starts[words] - first, lengths) + np.arange(lengths.sum())]

    def _encoded(self, words: list[str], latin: bool) -> tuple[np.ndarray, np.ndarray]:
        """Ids of words, one after another, and their number for each word."""
        if latin:
            # Latin letters in lower case need no normalizing, and each word ends at a token that ends a word.
            self.tokenizer.normalizer = None
            ids = np.array(self.tokenizer.encode_batch_fast([" ".join(words).lower()], add_special_tokens=False)[0].ids, "<u4")
            self.tokenizer.normalizer = self.normalizer
            ends = np.flatnonzero(self.ends_word[ids]) + 1
            if len(ends) == len(words):
                return ids, np.diff(ends, prepend=0)
        each = [x.ids for x in self.tokenizer.encode_batch_fast(words, add_special_tokens=False)]
        return np.array([k for ids in each for k in ids], "<u4"), np.array([len(ids) for ids in each], np.int64)

    def _learn(self, words: pa.Array, latin: bool) -> None:
        parts = [self._encoded(words[k : k + WORDS_A_CALL].to_pylist(), latin) for k in range(0, len(words), WORDS_A_CALL)]
        lengths = np.concatenate([self.lengths, *(x[1] for x in parts)])
        self.known = np.concatenate([self.known, *(x[0] for x in parts)])
        self.lengths, self.starts = lengths, np.cumsum(lengths) - lengths
        self.words = pa.concat_arrays([self.words, words])
        self.again = np.append(self.again, np.zeros(len(words), np.bool_))

    def ids(self, texts: list[str | None]) -> list[bytes]:
        """Ids of each text, as little-endian 32-bit numbers."""
        split = split_words(texts)
        words = split.values.dictionary_encode()
        if len(self.words) > CACHED_WORDS:
            often = np.flatnonzero(self.again)
            self._keep(often if len(often) < 3 * CACHED_WORDS // 4 else None)
        numbers = pc.fill_null(pc.index_in(words.dictionary, self.words), -1).to_numpy().astype(np.int64)
        self.again[numbers[numbers >= 0]] = True
        new = np.flatnonzero(numbers < 0)
        latin = pc.match_substring_regex(words.dictionary.take(pa.array(new)), LATIN_WORD).to_numpy(zero_copy_only=False)
        for some, is_latin in ((new[latin], True), (new[~latin], False)):
            numbers[some] = len(self.words) + np.arange(len(some))
            self._learn(words.dictionary.take(pa.array(some)), is_latin)
        used = numbers[words.indices.to_numpy()]
        return [self._joined(used[a:b]).tobytes() for a, b in pairwise(split.offsets.to_pylist())]


_tokenizers: dict[str, WordTokenizer] = {}


def _pieces(path: str, capacity: int, end_id: int):
    closing = np.array([end_id], "<u4").tobytes()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if path not in _tokenizers:
            _tokenizers[path] = WordTokenizer(path)
        tokenizer = _tokenizers[path]
        for batch in small_batches(batches, 1):
            rows, pieces, parts = [], [], []
            for i, ids in enumerate(tokenizer.ids(batch.column(1).to_pylist())):
                ids += closing
                for k, at in enumerate(range(0, len(ids), 4 * capacity)):
                    rows.append(i)
                    pieces.append(k)
                    parts.append(ids[at : at + 4 * capacity])
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(rows, pa.int64())), pa.array(pieces, pa.int32()), pa.array([k * capacity for k in pieces], pa.int64()), pa.array([len(p) // 4 for p in parts], pa.int64()), pa.array(parts, pa.binary())],
                ["id", "piece", "start", "length", "ids"],
            )

    return run


def token_pieces(
    docs: DataFrame, tokenizer_path: str, capacity: int = CAPACITY, end_id: int = END_ID,
    id_column: str = "doc_id", text_column: str = "text",
) -> DataFrame:
    """One row per piece of a document: id, piece, start, length, ids (little-endian 32-bit)."""
    texts = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    schema = f"id {type_of(docs, id_column)}, piece int, start bigint, length bigint, ids binary"
    return texts.mapInArrow(_pieces(tokenizer_path, capacity, end_id), schema)


def packing_patterns(counts: dict[int, int], capacity: int = CAPACITY) -> list[tuple[int, list[int]]]:
    """(times, lengths in a sequence) that together use up counts, the number of pieces by length."""
    left = np.zeros(capacity + 1, np.int64)
    for length, count in counts.items():
        left[length] = count
    every = np.arange(capacity + 1)
    patterns = []
    while left.any():
        free, own, gap = left.copy(), [], capacity
        fitting = np.maximum.accumulate(np.where(free > 0, every, 0))
        while length := int(fitting[gap]):
            own.append(length)
            free[length] -= 1
            gap -= length
            if not free[length]:
                fitting = np.maximum.accumulate(np.where(free > 0, every, 0))
        while gap and own:
            room = gap + own[-1]
            first = 1 + np.flatnonzero(free[1:room])
            second = fitting[room - first]
            fits = (second > 0) & ((second != first) | (free[first] > 1))
            total = np.where(fits, first + second, 0)
            if not len(total) or total.max() <= own[-1]:
                break
            best = int(total.argmax())
            free[own.pop()] += 1
            pair = int(first[best]), int(second[best])
            for length in pair:
                free[length] -= 1
            own = sorted([*own, *pair], reverse=True)
            gap = capacity - sum(own)
            fitting = np.maximum.accumulate(np.where(free > 0, every, 0))
        uses = Counter(own)
        times = min(int(left[length]) // k for length, k in uses.items())
        for length, k in uses.items():
            left[length] -= times * k
        patterns.append((times, own))
    return patterns


def _places(patterns: list[tuple[int, list[int]]]) -> list[tuple[int, int, int, int, int, int]]:
    """For each pattern and length: length, first rank, rank after the last, pieces a sequence, first sequence, offset."""
    rows, taken, sequence = [], Counter(), 0
    for times, lengths in patterns:
        offset = 0
        for length, k in Counter(lengths).items():
            rows.append((length, taken[length], taken[length] + times * k, k, sequence, offset))
            taken[length] += times * k
            offset += length * k
        sequence += times
    return rows


def pack(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Add sequence_id and offset to pieces, which have a column length of at most capacity."""
    parts = int(pieces.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rows = saved(pieces.withColumn("__row", F.monotonically_increasing_id()), "pieces")
    # Equal lengths lie in row order over one or more partitions, however many there are.
    placed = saved(
        rows.repartitionByRange(parts, "length", "__row")
        .sortWithinPartitions("length", "__row")
        .withColumn("__part", F.spark_partition_id())
        .withColumn("__at", F.monotonically_increasing_id()),
        "pieces-by-length",
    )
    runs = placed.groupBy("length", "__part").agg(F.count(F.lit(1)).alias("n"), F.min("__at").alias("__first"))
    before = Window.partitionBy("length").orderBy("__part").rowsBetween(Window.unboundedPreceding, -1)
    runs = runs.withColumn("__before", F.coalesce(F.sum("n").over(before), F.lit(0)))
    counts = {r["length"]: r["n"] for r in runs.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    places = pieces.sparkSession.createDataFrame(
        _places(packing_patterns(counts, capacity)),
        "length bigint, __from bigint, __to bigint, __each bigint, __sequence bigint, __offset bigint",
    )
    # Both tables are bounded by the capacity and the number of partitions, not by the documents.
    rank = F.col("__at") - F.col("__first") + F.col("__before")
    ranked = placed.join(F.broadcast(runs.drop("n")), ["length", "__part"]).withColumn("__rank", rank)
    taken = F.col("__rank") - F.col("__from")
    return (
        ranked.join(F.broadcast(places), "length")
        .where("__rank >= __from and __rank < __to")
        .select(
            *pieces.columns,
            (F.col("__sequence") + F.floor(taken / F.col("__each"))).cast("long").alias("sequence_id"),
            (F.col("__offset") + taken % F.col("__each") * F.col("length")).alias("offset"),
        )
    )


def tokenizer_path(folder: str | None = None) -> str:
    """The default vocabulary file in a folder of tokenizers, by default that of TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


def pack_documents(docs: DataFrame, path: str | None = None) -> DataFrame:
    """Where each piece of each document goes, with a checksum of its ids."""
    pieces = token_pieces(docs, path or tokenizer_path())
    return pack(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids")).withColumnRenamed("id", "doc_id")


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed into sequences of 2048 tokens."""
    return pack_documents(read_table(spark, folder, "documents"))

"""Toxic texts, also where their words are disguised.

First the text is restored: look-alike characters, spacing and repetition count as noise in a channel, and a
character model of all documents tells the likeliest original (see ``restored_text``). Then the restored text is
judged by its words. A word or word beginning that labelled toxic texts hold far more often than clean ones is a mark; beginnings
catch inflected forms. A logistic model of a text's marks and its length gives the score. When it is fitted, a text's own
label is left out of the marks' counts.

The character model counts all documents. Marks and weights are learned from about TRAINING_ROWS labelled documents, chosen by hash.
Without labels of both kinds every score is 0. Null texts count as empty. Rows that repeat an id are scored one by
one; a null id has no label. Other columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ambulytics.llm.quality import fit_logistic
from ambulytics.llm.restored_text import ORDER, SYMBOLS, CharacterModel, character_counts, restorer
from ambulytics.llm.tables import read_table, saved, small_batches, type_of
from ambulytics.llm.words import word_prefixes

TRAINING_ROWS = 40_000
TOXIC = 0.7
#: Bytes of a word's beginning that can be a mark.
BEGINNINGS = (4, 5, 6, 7, 8)
#: Least number of toxic texts with a mark, and its least log-odds against other words.
MARK_TEXTS = 2
MARK_ODDS = 2.0
#: Everything in ASCII but letters separates words.
_LETTERS = bytes(k if k >= 128 or 97 <= k <= 122 else 32 for k in range(256))


def _word_keys(restored: str) -> np.ndarray:
    """Hashes of the words of a restored text and of their beginnings."""
    return word_prefixes(restored.encode("utf-8", "replace").translate(_LETTERS), BEGINNINGS)


@dataclass
class Marks:
    """Hashes of words and beginnings in order, with the toxic and clean training texts that hold them."""

    keys: np.ndarray
    toxic: np.ndarray
    clean: np.ndarray
    share: float

    def odds(self, at: np.ndarray, label: int | None = None) -> np.ndarray:
        """Log-odds of marks against the share of toxic texts, without one text of this label."""
        toxic = self.toxic[at] - (label == 1) + self.share
        clean = self.clean[at] - (label == 0) + 1 - self.share
        return np.log(np.maximum(toxic, 1e-9) / np.maximum(clean, 1e-9) * (1 - self.share) / self.share)

    def measures(self, restored: str, label: int | None = None) -> list[float]:
        """Log-odds of a text's strongest mark, how many words are marked and how strongly in all, and the text's length."""
        words = _word_keys(restored)
        at = np.searchsorted(self.keys, words)
        at[at == len(self.keys)] = 0
        marked = self.keys[at] == words if len(self.keys) else np.zeros(words.shape, np.bool_)
        some = marked.any(1)
        odds = np.where(marked[some], self.odds(at[some], label), 0).max(1, initial=0)
        _, first = np.unique(words[some, 0], return_index=True)
        excess = np.maximum(odds[first] - MARK_ODDS, 0).sum()
        return [float(odds.max(initial=0)), *np.log1p([(odds > MARK_ODDS).sum(), excess, len(words)]).tolist()]


def character_model(texts: DataFrame) -> CharacterModel:
    """Character model of the only column of texts. The table of counts is as large as the alphabet allows, whatever the corpus."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(SYMBOLS**ORDER, np.int64)
        for batch in batches:
            for counts in character_counts(x.as_py() for x in batch.column(0)):
                total += counts
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used, pa.int32()), pa.array(total[used])], ["cell", "n"])

    found = texts.mapInArrow(run, "cell int, n bigint").groupBy("cell").agg(F.sum("n").alias("n")).toPandas()
    counts = np.zeros(SYMBOLS**ORDER, np.int64)
    counts[found["cell"].to_numpy(np.int64)] = found["n"].to_numpy(np.int64)
    return CharacterModel(counts)


def _restored(model: CharacterModel):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        restore = restorer(model)
        for batch in small_batches(batches, 1):
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array([restore(x or "") for x in batch.column(1).to_pylist()])], ["label", "text"])

    return run


def _keys_by_text(wanted: np.ndarray | None):
    """How many of a task's texts hold each key; only the wanted ones, if given."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, 0):
            found = [np.unique(_word_keys(x)) for x in batch.column(0).to_pylist()]
            if wanted is not None:
                found = [x[np.isin(x, wanted, assume_unique=True)] for x in found]
            keys, n = np.unique(np.concatenate(found), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64)), pa.array(n)], ["key", "n"])

    return run


def learned_marks(sample: DataFrame) -> Marks:
    """Marks of toxic texts in a sample of restored texts (label, text) of bounded size."""
    sizes = dict(sample.groupBy("label").count().collect())
    share = sizes.get(1, 0) / sum(sizes.values())

    def counts(label: int, wanted: np.ndarray | None) -> tuple[np.ndarray, np.ndarray]:
        texts = sample.where(F.col("label") == label).select("text")
        found = texts.mapInArrow(_keys_by_text(wanted), "key bigint, n bigint").groupBy("key").agg(F.sum("n").alias("n"))
        found = found.where(F.col("n") >= (MARK_TEXTS if wanted is None else 1)).toPandas()
        return found["key"].to_numpy(np.int64).view(np.uint64), found["n"].to_numpy(np.int64)

    keys, toxic = counts(1, None)
    order = np.argsort(keys)
    keys, toxic = keys[order], toxic[order]
    clean = np.zeros(len(keys), np.int64)
    seen, n = counts(0, keys)
    clean[np.searchsorted(keys, seen)] = n
    marks = Marks(keys, toxic, clean, share)
    kept = marks.odds(np.arange(len(keys))) >= MARK_ODDS
    return Marks(keys[kept], toxic[kept], clean[kept], share)


def score_toxicity(
    docs: DataFrame, labels: DataFrame, held_out: Column, id_column: str = "doc_id", text_column: str = "text", label_column: str = "toxic",
) -> DataFrame:
    """One row per document: id, held_out, score (0 to 1), predicted (1 from a score of TOXIC on).

    Labels of documents for which held_out, a condition on the id, is true are not used.
    """
    rows = docs.select(F.col(id_column).alias("id"), F.coalesce(held_out, F.lit(False)).alias("held_out"), F.col(text_column).alias("text"))
    model = character_model(rows.select("text"))
    known = labels.select(F.col(id_column).alias("id"), F.col(label_column).cast("int").alias("label")).where("id is not null and label in (0, 1)")
    share = min(1.0, TRAINING_ROWS / max(known.count(), 1))
    chosen = known.where(F.pmod(F.xxhash64("id"), F.lit(1_000_003)) < share * 1_000_003)
    # The chosen labels are bounded by TRAINING_ROWS, so the texts needn't move to them.
    sample = rows.where(~F.col("held_out")).join(F.broadcast(chosen), "id").select("label", "text")
    sample = saved(sample.mapInArrow(_restored(model), "label int, text string"), "restored-sample")
    result = f"id {type_of(docs, id_column)}, held_out boolean, score double"
    if sample.select("label").distinct().count() < 2:
        scored = rows.select("id", "held_out", F.lit(0.0).alias("score"))
    else:
        marks = learned_marks(sample)

        def measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in small_batches(batches, 1):
                found = [marks.measures(t, y) for y, t in zip(*(c.to_pylist() for c in batch.columns), strict=True)]
                yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, pa.list_(pa.float64()))], ["label", "measures"])

        fitted = sample.mapInArrow(measured, "label int, measures array<double>").toPandas()
        x = np.stack(fitted["measures"])
        weights = fit_logistic(np.hstack([np.ones((len(x), 1)), x]), fitted["label"].to_numpy(np.float64))

        def judged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            restore = restorer(model)
            for batch in small_batches(batches, 2):
                x = np.array([marks.measures(restore(t or "")) for t in batch.column(2).to_pylist()])
                score = 1 / (1 + np.exp(-np.clip(weights[0] + x @ weights[1:], -500, 500)))
                yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(score)], ["id", "held_out", "score"])

        scored = rows.mapInArrow(judged, result)
    return scored.withColumn("predicted", (F.col("score") >= TOXIC).cast("int"))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document; a third of them, chosen by a checksum of the id, is held out from learning."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1
    docs, labels = read_table(spark, folder, "documents"), read_table(spark, folder, "labels")
    return score_toxicity(docs, labels, held_out).withColumnRenamed("id", "doc_id")

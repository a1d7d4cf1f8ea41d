"""Document quality from the text itself and from where the text was found.

A logistic classifier on simple measures of the text gives each document a probability of
being good. Sites and the sections within them then get a posterior share of good documents,
by empirical Bayes: a section is shrunk towards its site and a site towards the whole corpus,
the more so the fewer documents it has and the less such shares differ in general. The
document's own evidence is left out of its site's share and then combined with it.

The classifier is fitted on at most TRAINING_ROWS labelled documents, chosen by hash; all
counts of sites and sections cover every document. Without labels of both kinds every text
gets even odds. Null texts count as empty. A null site or section says nothing, and the next wider
level takes its place. Rows that repeat an id are judged one by one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ambulytics.llm.tables import read_table, saved, small_batches, type_of
from ambulytics.llm.words import ngram_hashes, word_hashes

TRAINING_ROWS = 20_000
GOOD = 0.5
_DIGIT, _UPPER, _LOWER, _HIGH, _WHITE = (
    np.isin(np.arange(256), list(x))
    for x in (b"0123456789", range(65, 91), range(97, 123), range(128, 256), b" \t\n\x0b\x0c\r")
)
_SLICE = 1 << 20


def text_measures(text: str | None, words: np.ndarray) -> list[float]:
    """Length, word length, repetition and character shares of one text; words are its word hashes."""
    data = (text or "").encode("utf-8", "replace")
    counts = np.zeros(256, np.int64)
    for at in range(0, len(data), _SLICE):
        counts += np.bincount(np.frombuffer(data[at : at + _SLICE], np.uint8), minlength=256)
    size, n = max(len(data), 1), max(len(words), 1)
    letters = _UPPER | _LOWER | _HIGH
    _, times = np.unique(words, return_counts=True)
    pairs = ngram_hashes(words, 2)
    lines = (text or "").split("\n")
    return [
        np.log1p(len(words)),
        len(data) / n,
        len(times) / n ** 0.9,
        times.max(initial=0) / n,
        float((words[1:] == words[:-1]).mean()) if len(words) > 1 else 0.0,
        len(np.unique(pairs)) / max(len(pairs), 1),
        counts[_DIGIT].sum() / size,
        counts[_UPPER].sum() / size,
        counts[~(letters | _DIGIT | _WHITE)].sum() / size,
        counts[list(b".,")].sum() / n,
        len(set(lines)) / len(lines),
        len(lines) / n,
    ]


def _measures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in small_batches(batches, 3):
        texts, found = batch.column(3), []
        for first, counts, hashes in word_hashes(x.as_py() for x in texts):
            ends = np.cumsum(counts)
            for k, (end, count) in enumerate(zip(ends.tolist(), counts.tolist(), strict=True)):
                found.append(text_measures(texts[first + k].as_py(), hashes[end - count : end]))
        yield pa.RecordBatch.from_arrays(
            [*batch.columns[:3], pa.array(found, pa.list_(pa.float64()))], ["id", "site", "section", "measures"]
        )


def _expanded(x: np.ndarray) -> np.ndarray:
    """Measures in standard units, with their squares; outliers are drawn in."""
    x = np.clip(x, -6, 6)
    return np.hstack([np.ones((len(x), 1)), x, x * x / 4])


def fit_logistic(x: np.ndarray, y: np.ndarray, penalty: float = 1.0, steps: int = 25) -> np.ndarray:
    """Weights of a ridge-penalised logistic regression, by Newton's method."""
    weights = np.zeros(x.shape[1])
    ridge = np.eye(x.shape[1]) * penalty
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + ridge, x.T @ (y - p) - penalty * weights)
        weights += step
        if np.abs(step).max() < 1e-6:
            break
    return weights


def _log_odds(p: Column) -> Column:
    p = F.greatest(F.least(p, F.lit(1 - 1e-6)), F.lit(1e-6))
    return F.log(p / (1 - p))


def _strength(groups: DataFrame, mean: Column) -> float:
    """How many documents the wider level's share is worth, from how much the groups' shares differ."""
    share = F.col("good") / F.col("n")
    row = groups.where("n > 1").agg(
        F.sum(F.col("n") * (share - mean) ** 2), F.sum("n"), F.count(F.lit(1)), F.sum(F.col("n") * mean * (1 - mean))
    ).first()
    if not row[1]:
        return 1e3
    within = row[3] / row[1]
    between = max((row[0] - within * row[2]) / row[1], within / 1e3)
    return float(min(max(within / between - 1, 1.0), 1e3))


def score_quality(
    docs: DataFrame, labels: DataFrame, site: Column, section: Column,
    id_column: str = "doc_id", text_column: str = "text", label_column: str = "quality",
) -> DataFrame:
    """One row per document: id, text_quality, site_quality, quality, kept."""
    texts = docs.select(
        F.col(id_column).alias("id"), site.cast("string").alias("site"), section.cast("string").alias("section"), F.col(text_column).alias("text")
    )
    schema = f"id {type_of(docs, id_column)}, site string, section string, measures array<double>"
    rows = saved(texts.mapInArrow(_measures, schema), "text-measures")
    known = labels.select(F.col(id_column).alias("id"), F.col(label_column).cast("double").alias("y")).where("id is not null and y is not null")
    total = max(known.count(), 1)
    chosen = known.where(F.pmod(F.xxhash64("id"), F.lit(1_000_003)) < min(1.0, TRAINING_ROWS / total) * 1_000_003)
    sample = rows.join(chosen, "id").select("measures", "y").toPandas()
    if sample["y"].nunique() < 2:
        p = F.lit(0.5)
    else:
        x = np.stack(sample["measures"])
        mean, spread = x.mean(0), x.std(0) + 1e-9
        weights = fit_logistic(_expanded((x - mean) / spread), sample["y"].to_numpy())
        half = len(mean)
        z = F.lit(float(weights[0]))
        for k in range(half):
            unit = F.greatest(F.least((F.col("measures")[k] - float(mean[k])) / float(spread[k]), F.lit(6.0)), F.lit(-6.0))
            z = z + unit * float(weights[1 + k]) + unit * unit * float(weights[1 + half + k] / 4)
        p = 1 / (1 + F.exp(-z))
    scored = saved(rows.select("id", "site", "section", p.alias("p")), "text-quality")
    overall = scored.agg(F.avg("p")).first()[0] or 0.5
    sums = [F.count(F.lit(1)).alias("n"), F.sum("p").alias("good")]
    # Saved on their own, so that the joins below can spread the documents of a busy site over several tasks.
    sites = saved(scored.where("site is not null").groupBy("site").agg(*sums), "site-sums")
    base = F.lit(float(overall))
    site_strength = _strength(sites, base)
    sections = saved(scored.where("site is not null and section is not null").groupBy("site", "section").agg(*sums), "section-sums")
    sites = sites.toDF("site", "site_n", "site_good")
    of_site = F.col("site_good") / F.col("site_n")
    section_strength = _strength(sections.join(sites, "site"), of_site)
    joined = scored.join(sites, "site", "left").join(sections, ["site", "section"], "left")
    share = F.coalesce((F.col("site_good") - F.col("p") + site_strength * base) / (F.col("site_n") - 1 + site_strength), base)
    joined = joined.withColumn("share", share)
    share = F.coalesce((F.col("good") - F.col("p") + section_strength * F.col("share")) / (F.col("n") - 1 + section_strength), F.col("share"))
    joined = joined.withColumn("site_quality", share)
    odds = _log_odds(F.col("p")) + _log_odds(F.col("site_quality")) - _log_odds(base)
    joined = joined.withColumn("quality", 1 / (1 + F.exp(-odds)))
    return joined.select("id", F.col("p").alias("text_quality"), "site_quality", "quality", (F.col("quality") >= GOOD).alias("kept"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document; its source is the site and its language edition the section."""
    docs, labels = read_table(spark, folder, "documents"), read_table(spark, folder, "labels")
    return score_quality(docs, labels, F.col("source"), F.col("lang")).withColumnRenamed("id", "doc_id")

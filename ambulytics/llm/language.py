"""Language identification that weighs a text's letters against what its page and site say.

Four pieces of evidence are combined by Bayes' rule, each as a probability per language:

* the text: byte trigrams of the whole text under a profile of each language,
* the language that the markup declares,
* the country or language suffix of the address,
* the site: how often its other texts are in each language, smoothed towards its domain and
  the domain towards the whole corpus, so a site with few texts says little.

How far markup, suffixes and sites can be trusted is counted on all rows by grouped
aggregation, against the language of the text alone. Profiles are fitted on a sample of at
most PROFILE_TEXTS different texts for each declared language, chosen by hash; copies of a text
count once. A language needs LEAST_TEXTS rows.

A text is accepted when one language reaches ACCEPTED of the probability. Null, empty or
letterless texts have no evidence of their own and are rejected with language null. Null
evidence is left out. Where no language has enough rows nothing can be judged, and every text is accepted with
language null. Rows that repeat an id are judged one by one. Other columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ambulytics.llm.html_text import host_of, text_blocks
from ambulytics.llm.tables import drop_rows, read_table, saved, small_batches, type_of

PROFILE_TEXTS = 2000
LEAST_TEXTS = 5
ACCEPTED = 0.6
CELLS = 1 << 15
#: Neighbouring trigrams share letters, so each counts for less than independent evidence.
TRIGRAM_WEIGHT = 0.3
#: Texts beyond this many trigrams are no surer than ones of this length.
MOST_TRIGRAMS = 400.0
SITE_STRENGTH = 20.0
_SLICE = 1 << 20
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
#: Letters are a-z and all bytes of other scripts; everything else separates words.
_LETTER = (_LOWER >= 97) & (_LOWER < 123) | (np.arange(256) >= 128)


def trigram_cells(data: bytes) -> np.ndarray:
    """Hash cell of every byte trigram that holds a letter at its middle."""
    codes = np.frombuffer(data, np.uint8)
    codes = np.where(_LETTER[codes], _LOWER[codes], np.uint8(32)).astype(np.uint32)
    grams = codes[:-2] << 16 | codes[1:-1] << 8 | codes[2:]
    return (grams[codes[1:-1] != 32] * np.uint32(2654435761)) >> np.uint32(32 - CELLS.bit_length() + 1)


def _cells(text: str | None) -> Iterator[np.ndarray]:
    data = (text or "").encode("utf-8", "replace")
    for at in range(0, len(data), _SLICE):
        yield trigram_cells(b" " * (at == 0) + data[max(at - 2, 0) : at + _SLICE] + b" " * (at + _SLICE >= len(data)))


def _cell_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts: dict[str, np.ndarray] = {}
    for batch in small_batches(batches, 1):
        for language, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
            own = counts.setdefault(language, np.zeros(CELLS, np.int64))
            for cells in _cells(text.as_py()):
                own += np.bincount(cells, minlength=CELLS)
    for language, own in counts.items():
        cells = np.flatnonzero(own)
        yield pa.RecordBatch.from_arrays(
            [pa.array([language] * len(cells), pa.string()), pa.array(cells, pa.int32()), pa.array(own[cells], pa.int64())],
            ["language", "cell", "n"],
        )


def language_profiles(texts: DataFrame, sample: int = PROFILE_TEXTS) -> tuple[list[str], np.ndarray]:
    """Languages and the log-probability of each cell under each, from texts with a declared language."""
    hashed = texts.where("declared is not null").select("declared", "text", F.xxhash64("text").alias("text_hash"))
    distinct = saved(hashed.groupBy("declared", "text_hash").agg(F.count(F.lit(1)).alias("n")), "distinct-texts")
    sizes = {
        r["declared"]: r["texts"]
        for r in distinct.groupBy("declared").agg(F.sum("n").alias("n"), F.count(F.lit(1)).alias("texts"))
        .where(F.col("n") >= LEAST_TEXTS).collect()
    }
    if not sizes:
        return [], np.zeros((0, CELLS))
    share = F.create_map(*[F.lit(x) for k, n in sizes.items() for x in (k, min(1.0, sample / n))])
    near = distinct.where(F.pmod("text_hash", F.lit(1_000_003)) < share[F.col("declared")] * 1_000_003)
    # About as many as wanted are left for each language, so its window is small.
    place = F.row_number().over(Window.partitionBy("declared").orderBy("text_hash"))
    chosen = near.withColumn("place", place).where(F.col("place") <= sample).select("declared", "text_hash")
    rows = (
        hashed.join(F.broadcast(chosen), ["declared", "text_hash"], "left_semi")
        .dropDuplicates(["declared", "text_hash"]).select("declared", "text")
        .mapInArrow(_cell_counts, "language string, cell int, n bigint")
        .groupBy("language", "cell").agg(F.sum("n").alias("n")).toPandas()
    )
    names = sorted(rows["language"].unique())
    counts = np.full((len(names), CELLS), 0.5)
    counts[[names.index(x) for x in rows["language"]], rows["cell"]] += rows["n"]
    return names, np.log(counts / counts.sum(1, keepdims=True))


def _text_evidence(profiles):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = np.ascontiguousarray(profiles.value.T, np.float32)
        for batch in small_batches(batches, 1):
            evidence = []
            for text in batch.column(1):
                total, count = np.zeros(table.shape[1]), 0
                for cells in _cells(text.as_py()):
                    total += table[cells].sum(0, dtype=np.float64)
                    count += len(cells)
                if count:
                    total *= TRIGRAM_WEIGHT * min(1.0, MOST_TRIGRAMS / count)
                    total = np.exp(total - total.max())
                    evidence.append(total / total.sum())
                else:
                    evidence.append(None)
            rest = [batch.column(k) for k in (0, 2, 3, 4, 5)]
            yield pa.RecordBatch.from_arrays(
                [*rest, pa.array(evidence, pa.list_(pa.float64()))], ["id", "declared", "suffix", "host", "domain", "evidence"]
            )

    return run


def _with_shares(rows: DataFrame, signal: str, languages: int) -> DataFrame:
    """Rows with the summed evidence per language of all texts with the same signal, as {signal}_n.

    The sums are saved on their own, so that the join can spread the texts of a busy site over several tasks.
    """
    sums = [F.sum(F.col("evidence")[k]) for k in range(languages)]
    seen = rows.where(F.col(signal).isNotNull() & F.col("evidence").isNotNull()).select(signal, "evidence")
    return rows.join(saved(seen.groupBy(signal).agg(F.array(*sums).alias(f"{signal}_n")), f"{signal}-sums"), signal, "left")


def _smoothed(counts: Column, parent: Column, own: Column | None = None) -> Column:
    """Posterior mean under a prior worth SITE_STRENGTH texts; a text's own evidence is taken out."""
    if own is not None:
        counts = F.zip_with(counts, own, lambda n, x: F.greatest(n - x, F.lit(0.0)))
    total = F.aggregate(counts, F.lit(0.0), lambda a, x: a + x) + SITE_STRENGTH
    return F.zip_with(counts, parent, lambda n, p: (n + SITE_STRENGTH * p) / total)


def identify_languages(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    declared: Column | None = None,
    suffix: Column | None = None,
    host: Column | None = None,
    domain: Column | None = None,
) -> DataFrame:
    """One row per document: id, language, probability, text_language, kept."""
    none = F.lit(None).cast("string")
    texts = docs.select(
        F.col(id_column).alias("id"),
        F.col(text_column).alias("text"),
        *[(none if c is None else F.nullif(F.lower(F.trim(c.cast("string"))), F.lit(""))).alias(n) for n, c in
          (("declared", declared), ("suffix", suffix), ("host", host), ("domain", domain))],
    )
    names, profiles = language_profiles(texts)
    if not names:
        return texts.select("id", none.alias("language"), F.lit(0.0).alias("probability"), none.alias("text_language"), F.lit(True).alias("kept"))
    count = len(names)
    sent = docs.sparkSession.sparkContext.broadcast(profiles)
    schema = f"id {type_of(docs, id_column)}, declared string, suffix string, host string, domain string, evidence array<double>"
    rows = saved(texts.mapInArrow(_text_evidence(sent), schema), "language-evidence")
    seen = rows.where("evidence is not null")
    overall = np.array([x or 0.0 for x in seen.agg(*[F.sum(F.col("evidence")[k]) for k in range(count)]).first()])
    overall = (overall + 1) / (overall + 1).sum()
    prior = F.array(*[F.lit(float(x)) for x in overall])

    # P(signal | language) up to a factor: what the signal's texts are in, over the corpus shares.
    judged = rows
    for signal, given in (("declared", declared), ("suffix", suffix), ("domain", domain), ("host", host)):
        if given is None:
            judged = judged.withColumn(f"{signal}_n", F.lit(None).cast("array<double>"))
        else:
            judged = _with_shares(judged, signal, count)
    domain_prior = F.when(F.col("domain_n").isNull(), prior).otherwise(_smoothed(F.col("domain_n"), prior, F.col("evidence")))
    judged = judged.withColumn("domain_prior", domain_prior)
    site = F.when(F.col("host_n").isNull(), F.col("domain_prior")).otherwise(
        _smoothed(F.col("host_n"), F.col("domain_prior"), F.col("evidence"))
    )
    joint = F.zip_with("evidence", site, lambda e, p: e * p)
    for signal in ("declared", "suffix"):
        ratio = F.zip_with(_smoothed(F.col(f"{signal}_n"), prior, F.col("evidence")), prior, lambda a, b: a / b)
        joint = F.when(F.col(f"{signal}_n").isNull(), joint).otherwise(F.zip_with(joint, ratio, lambda a, b: a * b))
    labels = F.array(*[F.lit(n) for n in names])
    judged = judged.withColumn("joint", joint)
    total = F.aggregate("joint", F.lit(0.0), lambda a, x: a + x)
    top = F.array_max("joint")
    probability = F.coalesce(top / total, F.lit(0.0))
    return judged.select(
        "id",
        F.when(top.isNotNull(), F.element_at(labels, F.array_position("joint", top).cast("int"))).alias("language"),
        probability.alias("probability"),
        F.when(F.col("evidence").isNotNull(), F.element_at(labels, F.array_position("evidence", F.array_max("evidence")).cast("int"))).alias("text_language"),
        (probability >= ACCEPTED).alias("kept"),
    )


def identify_document_languages(docs: DataFrame) -> DataFrame:
    """Languages of documents, whose site is their source; they have no address, so no suffix."""
    return identify_languages(docs, declared=F.col("lang"), host=F.col("source"))


def _page_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in small_batches(batches, 1):
        texts = [" ".join(b.text for b in text_blocks(page.as_py())) for page in batch.column(1)]
        columns = [batch.column(0), pa.array(texts, pa.string()), *batch.columns[2:]]
        yield pa.RecordBatch.from_arrays(columns, ["id", "text", "declared", "host"])


def identify_page_languages(pages: DataFrame, id_column: str = "page_id", url_column: str = "url", html_column: str = "html") -> DataFrame:
    """Languages of web pages, from their text, the lang attribute of their markup and their address.

    The suffix is the last label of the host, the domain its last two.
    """
    lang = F.lower(F.regexp_extract(html_column, r"(?i)<html\b[^>]*?\blang\s*=\s*[\"']?([a-z]{2,3})\b", 1))
    rows = pages.select(F.col(id_column).alias("id"), F.col(html_column).alias("html"), lang.alias("declared"), host_of(F.col(url_column)).alias("host"))
    texts = saved(rows.mapInArrow(_page_texts, f"id {type_of(pages, id_column)}, text string, declared string, host string"), "page-texts")
    return identify_languages(
        texts, "id", declared=F.col("declared"), host=F.col("host"),
        suffix=F.regexp_extract("host", r"\.([a-z][a-z0-9-]*)$", 1), domain=F.regexp_extract("host", r"([^.]+\.[a-z][a-z0-9-]*)$", 1),
    )


def page_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every page, and whether it is certain enough to keep the page."""
    return identify_page_languages(read_table(spark, folder, "pages")).withColumnRenamed("id", "page_id")


def drop_unidentified(docs: DataFrame) -> DataFrame:
    """The documents whose language is certain enough."""
    return drop_rows(docs, lambda rows: identify_document_languages(rows).where("not kept").select(F.col("id").alias("doc_id")))

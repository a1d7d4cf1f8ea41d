import math
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from ambulytics.llm import interpolated_lm
from ambulytics.llm.interpolated_lm import score_texts
from ambulytics.llm.language import drop_unidentified, identify_languages, identify_page_languages, language_profiles
from ambulytics.llm.quality import score_quality


def test_scores_match_counts_and_the_model_predicts_held_out_text(spark, monkeypatch):
    monkeypatch.setattr(interpolated_lm, "BLOCK_TOKENS", 500)
    monkeypatch.setattr(interpolated_lm, "SHARD_TOKENS", 700)
    rng = random.Random(4)
    follow = {k: rng.sample(range(50), 3) for k in range(50)}

    def text(n):
        words = [rng.randrange(50)]
        while len(words) < n:
            words.append(rng.choice(follow[words[-1]]))
        return " ".join(f"W{w}" for w in words)

    texts = [text(rng.choice([1, 20, 1500])) for _ in range(60)] + [None, "", "unknown Words w1"]
    held = [k % 5 == 0 or k == 62 for k in range(63)]
    tokens = [[*(t or "").lower().split(), None] for t in texts]
    counts = Counter(w for t, h in zip(tokens, held, strict=True) if not h for w in t)
    n, v = sum(counts.values()), len(counts)
    table = spark.createDataFrame([(k, t, h) for k, (t, h) in enumerate(zip(texts, held, strict=True))], "doc_id long, text string, held boolean")
    rows = {r["id"]: r for r in score_texts(table, F.col("held")).collect()}
    for k, own in enumerate(tokens):
        r = rows[k]
        assert (r["n_tokens"], r["n_known"], r["train_tokens"], r["held_out"]) == (len(own), sum(counts[w] > 0 for w in own), n, held[k])
        assert r["base_score"] == pytest.approx(sum(math.log10((counts[w] + 0.1) / (n + 0.1 * (v + 1))) for w in own))
        assert r["score"] < 0
    unseen = [rows[k] for k in range(0, 60, 5)]
    assert sum(r["score"] for r in unseen) > 0.5 * sum(r["base_score"] for r in unseen)
    assert score_texts(table.limit(0), F.col("held")).count() == 0


WORDS = {"en": "the and with that which from have this there would", "de": "und der nicht eine sich auch werden über durch für"}


def test_languages_are_told_from_text_and_from_the_site(spark):
    rng = random.Random(6)
    rows = []
    for k in range(300):
        truth = rng.choice(["en", "de"])
        text = " ".join(rng.choices(WORDS[truth].split(), k=rng.choice([1, 5, 50])))
        rows.append((k, text, truth if k % 10 else ("de" if truth == "en" else "en"), f"{truth}{rng.randrange(3)}.example", truth, truth))
    rows += [(300, None, "en", None, None, None), (301, "1234 !!", "de", "x", "de", None), (302, "und", None, "de1.example", None, None)]
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, suffix string, truth string")
    found = {r["id"]: r for r in identify_languages(table, declared=F.col("lang"), suffix=F.col("suffix"), host=F.col("source")).collect()}
    assert sum(found[r[0]]["language"] == r[5] for r in rows[:300]) >= 295
    assert not found[300]["kept"] and not found[301]["kept"] and found[302]["language"] == "de"
    assert {300, 301}.isdisjoint(r["doc_id"] for r in drop_unidentified(table).collect())
    assert identify_languages(table.limit(0)).count() == 0


def test_each_kind_of_evidence_can_decide(spark):
    rng = random.Random(8)
    rows = [(k, " ".join(rng.choices(WORDS[x].split(), k=30)), x, x, f"{x}.example") for k in range(200) for x in ("en", "de")]
    open_text = "the und which nicht"
    for at in range(3):
        for x in ("en", "de"):
            signals = [None, None, None]
            signals[at] = f"{x}.example" if at == 2 else x
            rows.append((1000 + len(rows), open_text, *signals))
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string, suffix string, host string")
    found = identify_languages(table, declared=F.col("lang"), suffix=F.col("suffix"), host=F.col("host"))
    assert [r["language"] for r in found.where("id >= 1000").orderBy("id").collect()] == ["en", "de"] * 3


def test_pages_are_judged_by_text_markup_and_address(spark):
    rng = random.Random(9)
    pages = []
    for k in range(60):
        x = ("en", "de")[k % 2]
        text = " ".join(rng.choices(WORDS[x].split(), k=40))
        pages.append((k, f"http://www.site{k % 4}.{x}/{k}", f"<!DOCTYPE html><html class=a lang='{x.upper()}-XX'><nav>und und</nav><p>{text}</p></html>"))
    pages += [(60, "http://www.site1.de/", "<p>the und which nicht</p>"), (61, "http://www.site0.en/", "<p>the und which nicht</p>"), (62, None, None), (63, "?", "")]
    table = spark.createDataFrame(pages, "page_id long, url string, html string").selectExpr("*", "'x' as host", "1 as text")
    found = {r["id"]: r for r in identify_page_languages(table).collect()}
    assert [found[k]["language"] for k in range(64)] == ["en", "de"] * 30 + ["de", "en", None, None]
    assert not found[62]["kept"] and identify_page_languages(table.limit(0)).count() == 0


def test_texts_stay_where_no_language_is_declared(spark):
    table = spark.createDataFrame([(k, "the and with", None, "a") for k in range(20)] + [(20, None, "en", "a")], "doc_id long, text string, lang string, source string")
    assert drop_unidentified(table).count() == 21


def test_copies_of_a_text_count_once_in_a_profile(spark):
    texts = [("en", f"{word} and the {word}") for word in WORDS["en"].split()]

    def profile(rows, sample):
        return language_profiles(spark.createDataFrame(rows, "declared string, text string"), sample)[1]

    assert np.array_equal(profile(texts + texts[:1] * 50, 100), profile(texts, 100))
    same_length = [("en", f"{k:03}".translate(str.maketrans("0123456789", "abcdefghij"))) for k in range(200)]
    counts = np.exp(profile(same_length * 3, 20))
    assert round((counts / counts.min() - 1).sum() / 2) <= 20 * 3


def test_quality_learns_from_labels_and_sites(spark):
    rng = random.Random(7)
    rows, labels = [], []
    for k in range(400):
        good = rng.random() < 0.7
        words = [f"{rng.choice('abcdefgh')}{rng.randrange(900)}" for _ in range(60)]
        text = " ".join(words) + "." if good else " ".join([words[0]] * 40 + ["###"] * 9)
        rows.append((k, text, f"s{int(good)}{k % 3}", "en"))
        if k % 2:
            labels.append((k, int(good)))
    rows += [(400, None, None, None), (401, "", "s10", None)]
    table = spark.createDataFrame(rows, "doc_id long, text string, source string, lang string")
    known = spark.createDataFrame(labels, "doc_id long, quality int")
    found = {r["id"]: r for r in score_quality(table, known, F.col("source"), F.col("lang")).collect()}
    assert sum(found[k]["kept"] == (rows[k][2][1] == "1") for k in range(0, 400, 2)) >= 198
    assert len(found) == 402 and all(r["quality"] is not None for r in found.values())
    assert score_quality(table, known.limit(0), F.col("source"), F.col("lang")).where("quality = 0.5").count() == 402
    assert score_quality(table.limit(0), known, F.col("source"), F.col("lang")).count() == 0

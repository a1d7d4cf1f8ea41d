import itertools
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from ambulytics.llm import restored_text
from ambulytics.llm.restored_text import GAP, ORDER, SYMBOLS, CharacterModel, character_counts, readings, restored_span, restorer
from ambulytics.llm.toxicity import character_model, score_toxicity

# Made up for the tests: harmless words that stand for toxic ones, and ordinary words.
MARKED = ["grumblock", "snollig", "vexatron", "drablet"]
PLAIN = "garden window letter mountain river simple evening yellow market station paper winter bottle candle silver".split()
CORPUS = [" ".join(PLAIN), " ".join(MARKED)] * 20


@pytest.fixture(scope="module")
def model():
    return CharacterModel(sum(character_counts(CORPUS)))


def test_disguised_words_are_restored(model):
    restore = restorer(model)
    assert restore("A Gr0mbl0ck? No: grumbl0ck, v3x4tr0n!") .split()[-2:] == ["grumblock,", "vexatron!"]
    assert restore("d r a b l e t") == restore("d.r.a.b.l.e.t") == restore("draaaablet") == "drablet"
    assert restore("in 2024 we paid 300 $ for 15 yellow letters") == "in 2024 we paid 300 $ for 15 yellow letters"
    assert restore("") == "" and restore("Ça été") == "ça été"


def test_the_path_is_the_likeliest_of_all(model, monkeypatch):
    monkeypatch.setattr(restored_text, "PATHS", 10_000)

    def value(letters, cost):
        state, total = SYMBOLS ** (ORDER - 1) - 1, cost
        for letter in letters:
            code = restored_text._code(letter)
            total += float(model.logs[state, code]) + float(np.log(12))
            state = (state * SYMBOLS + code) % SYMBOLS ** (ORDER - 1)
        return total + float(model.logs[state, GAP])

    for span in ["sn0ll1g", "dr4bl3t", "v.3.x", "w1i1iint3rr", "$1lv3r"]:
        every = [("".join(x[0] for x in path), sum(x[1] for x in path)) for path in itertools.product(*readings(span))]
        assert value(*max(every, key=lambda x: value(*x))) == pytest.approx(max(value(t, c) for t, c in every if t == restored_span(span, model)))


def test_character_counts_do_not_depend_on_slices(spark):
    texts = ["Two  words", None, "", "élan 42", "x" * 50]
    whole = sum(character_counts(texts))
    assert whole.sum() > 0 and np.array_equal(whole, sum(character_counts(texts * 1, 1 << 20)))
    table = spark.createDataFrame([(t,) for t in texts], "text string").repartition(1)
    assert np.allclose(character_model(table).logs, CharacterModel(whole).logs)


def test_held_out_toxic_texts_are_found_even_in_disguise(spark):
    rng = random.Random(1)
    rows, labels = [], []
    for k in range(600):
        words = rng.choices(PLAIN, k=rng.choice([5, 40, 200]))
        toxic = k % 4 == 0
        if toxic:
            for _ in range(3):
                word = rng.choice(MARKED) + rng.choice(["", "", "en", "s"])
                if k % 3 == 0:
                    word = rng.choice([word.replace("o", "0").replace("e", "3"), " ".join(word), word.replace("l", "llll")])
                words.insert(rng.randrange(len(words)), word)
        rows.append((k, " ".join(words), "x", 0.5))
        labels.append((k, int(toxic)))
    rows += [(600, None, None, None), (601, "", None, None), (None, "grumblock snollig vexatron", None, None), (4, rows[4][1], None, None), (602, "silver " * 200_000, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, label string, score double")
    known = spark.createDataFrame(labels + [(700, 1), (None, 1), (5, None)], "doc_id long, toxic int")
    found = score_toxicity(docs, known, F.col("doc_id") % 3 == 0).collect()
    assert len(found) == len(rows)
    by_id = {r["id"]: r for r in found}
    held = [k for k in range(600) if k % 3 == 0]
    assert all(by_id[k]["held_out"] == (k % 3 == 0) for k in range(600))
    assert sum(by_id[k]["predicted"] == (k % 4 == 0) for k in held) >= 0.97 * len(held)
    assert [by_id[k]["predicted"] for k in (600, 601, None, 602)] == [0, 0, 1, 0]
    assert all(0 <= r["score"] <= 1 and r["predicted"] == (r["score"] >= 0.7) for r in found)


def test_without_labels_or_documents(spark):
    docs = spark.createDataFrame([(1, "garden"), (2, None)], "doc_id long, text string")
    labels = spark.createDataFrame([(1, 0)], "doc_id long, toxic int")
    assert [r["score"] for r in score_toxicity(docs, labels, F.lit(False)).collect()] == [0, 0]
    assert score_toxicity(docs.limit(0), labels, F.lit(False)).count() == 0

import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from ambulytics.llm import decontaminate, packing
from ambulytics.llm.decontaminate import contained_items, drop_contaminated
from ambulytics.llm.packing import TOKENIZER_FILE, pack, packing_patterns, token_pieces, tokenizer_path


def test_items_are_found_as_by_brute_force(spark, monkeypatch):
    rng = random.Random(5)
    vocabulary = [f"v{k}" for k in range(300)]
    items = [" ".join(rng.choices(vocabulary, k=n)) for n in (3, 5, 6, 12, 30, 60)] + [None, "", "v1 V2"]
    docs = []
    for _ in range(60):
        words = rng.choices(vocabulary, k=rng.choice([2, 40, 3000]))
        for item in rng.sample(items[:6], 2):
            own = item.split()
            if rng.random() < 0.5:
                own[rng.randrange(len(own))] = "changed"
            at = rng.randrange(len(words))
            words[at:at] = own
        docs.append(" ".join(words))
    docs += [None, "", "v1 v2"]

    def grams(text, n):
        words = (text or "").lower().split()
        return {tuple(words[k : k + n]) for k in range(len(words) - n + 1)}

    want = set()
    for k, item in enumerate(items):
        n = min(5, len((item or "").split()))
        own = grams(item, n) if n else set()
        want |= {(d, k) for d, text in enumerate(docs) if own and 100 * len(own & grams(text, n)) >= 75 * len(own)}
    table = spark.createDataFrame(list(enumerate(docs)), "doc_id long, text string").withColumn("number", F.lit(1))
    tests = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    assert {(r["id"], r["item"]) for r in contained_items(table, tests).collect()} == want
    monkeypatch.setattr(decontaminate, "BLOCK_SHINGLES", 20)
    assert {(r["id"], r["item"]) for r in contained_items(table, tests).collect()} == want
    assert drop_contaminated(table, tests).count() == len(docs) - len({d for d, _ in want})
    assert contained_items(table, tests.limit(0)).count() == 0


@pytest.mark.parametrize("seed", range(5))
def test_patterns_use_every_piece_once_and_fill_sequences(seed):
    rng = np.random.default_rng(seed)
    lengths = np.minimum(rng.lognormal(3, 1, 3000).astype(int) + 1, 100)
    counts = dict(zip(*(x.tolist() for x in np.unique(lengths, return_counts=True)), strict=True))
    used, sequences = {}, 0
    for times, own in packing_patterns(counts, 100):
        assert times > 0 and sum(own) <= 100
        sequences += times
        for length in own:
            used[length] = used.get(length, 0) + times
    assert used == counts
    assert sequences <= 1.01 * -(-lengths.sum() // 100) + 1


def test_two_documents_replace_the_smallest_where_they_fit_better():
    assert sorted(packing_patterns({60: 1, 30: 1, 25: 1, 15: 1}, 100)[0][1]) == [15, 25, 60]


def test_pieces_hold_all_ids_and_fill_their_places(spark):
    # Made up for the test: control strings, odd characters and punctuation that a tokenizer may treat specially.
    texts = ["J̌ ΑΣ Σ's <|ENDOFTEXT|> a<|endoftext|>b\x1cc d ́x İ I'M don't 12ab… a., é, ô. Ab.,, x, , .", None, "", " \n", "one two " * 900, "same", "same"]
    path = os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    tokenizer = Tokenizer.from_file(path)
    docs = spark.createDataFrame([(k, t, 1) for k, t in enumerate(texts)], "doc_id long, text string, length int")
    rows = pack(token_pieces(docs, path, 512), 512).collect()
    for k, text in enumerate(texts):
        own = sorted((r for r in rows if r["id"] == k), key=lambda r: r["piece"])
        ids = np.frombuffer(b"".join(r["ids"] for r in own), "<u4").tolist()
        assert ids == [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        assert [r["length"] for r in own[:-1]] == [512] * (len(own) - 1)
    ends = {}
    for r in sorted(rows, key=lambda r: (r["sequence_id"], r["offset"])):
        assert ends.get(r["sequence_id"], 0) == r["offset"]
        ends[r["sequence_id"]] = r["offset"] + r["length"]
    assert max(ends.values()) <= 512
    assert pack(token_pieces(docs.limit(0), path)).count() == 0


def test_word_ids_are_the_tokenizers_own():
    path = tokenizer_path()
    words = packing.WordTokenizer(path)
    rng = random.Random(9)
    letters = [*"aBcİIıßÉé0 9'’.,!?()-\"×… \n—$#ΣςÅ한", "̇", "ͅ", "CUMHURİYETİ.", "BELEDİYESİ,", "'s", "don't."]
    texts = ["".join(rng.choices(letters, k=rng.randrange(1, 30))) for _ in range(5000)]
    for text, ids in zip(texts, words.ids(texts), strict=True):
        assert np.frombuffer(ids, "<u4").tolist() == words.tokenizer.encode(text, add_special_tokens=False).ids, text


def test_words_are_tokenized_once_and_in_small_calls():
    words = packing.WordTokenizer(tokenizer_path())
    calls, tokenizer = [], words.tokenizer

    class Recorded:
        normalizer = tokenizer.normalizer

        def encode_batch_fast(self, texts, **options):
            calls.append(sum(len(t.split()) for t in texts))
            return tokenizer.encode_batch_fast(texts, **options)

    words.tokenizer = Recorded()
    words.ids(["One one, one. (one", "one; One! one"])
    assert sum(calls) == 6  # one, (one and four marks
    calls.clear()
    letters = "abcdefghijklmnopqrstuvwxyz"
    words.ids([" ".join(a + b + c + d for a in letters for b in letters for c in letters for d in "xy")])
    assert sum(calls) == 2 * 26**3 and max(calls) <= 10_000


def test_forgotten_words_get_the_same_ids_again(monkeypatch):
    monkeypatch.setattr(packing, "CACHED_WORDS", 40)
    words = packing.WordTokenizer(tokenizer_path())
    rng = random.Random(3)
    for _ in range(60):
        texts = [" ".join(f"w{chr(97 + min(25, int(rng.expovariate(0.2))))}{rng.choice('xyzß1')}" for _ in range(12)), "", "The end."]
        for text, ids in zip(texts, words.ids(texts), strict=True):
            assert np.frombuffer(ids, "<u4").tolist() == words.tokenizer.encode(text, add_special_tokens=False).ids

import re
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from ambulytics.llm.tables import small_batches
from ambulytics.llm.words import SLICE_BYTES, shingle_sets, word_hashes


def words(text):
    return (text or "").encode().lower().split()


def test_equal_words_have_equal_hashes_in_any_text():
    texts = ["The cat\tsat", None, "", "  ", "éa cat THE", "x" * 5, "cat " * (SLICE_BYTES // 3), "sat"]
    seen = {}
    for first, counts, hashes in word_hashes(texts):
        at = 0
        for row, count in enumerate(counts.tolist(), first):
            own = words(texts[row])
            assert len(own) == count
            for word, value in zip(own, hashes[at : at + count].tolist(), strict=True):
                assert seen.setdefault(word, value) == value
            at += count
    assert len(set(seen.values())) == len(seen)


def test_shingle_sets_match_word_sequences():
    texts = ["a b c d e f a b c d e", "a b c d e f", "a b", "A  B", "", None]
    sets = list(shingle_sets(texts))
    assert [len(s) for s in sets] == [6, 2, 1, 1, 0, 0]
    assert set(sets[1]) <= set(sets[0]) and sets[2] == sets[3]


def test_small_batches_keep_every_row_in_order():
    texts = ["a" * n for n in (5, 0, 30, 3, 3, 3)] + [None]
    batch = pa.RecordBatch.from_arrays([pa.array(texts)], ["text"])
    parts = list(small_batches(iter([batch]), 0, 10))
    assert [x for p in parts for x in p.column(0).to_pylist()] == texts
    assert max(sum(len(x or "") for x in p.column(0).to_pylist()) for p in parts if p.num_rows > 1) <= 10
    assert list(small_batches(iter([batch.slice(0, 0)]), 0)) == []
    assert np.all([p.num_rows for p in parts])


def test_memory_of_small_batches_is_given_back_at_the_end():
    def own_mb():
        return int(re.search(r"RssAnon:\s+(\d+)", Path("/proc/self/status").read_text())[1]) / 1024

    batch = pa.RecordBatch.from_arrays([pa.array(["a b " * 25] * 10_000)], ["text"])
    before = own_mb()
    for part in small_batches(iter([batch] * 3), 0):
        derived = [pc.ascii_split_whitespace(part.column(0)) for _ in range(20)]
        del derived
    assert own_mb() - before < 20

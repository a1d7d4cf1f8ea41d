import hashlib
import random
import re

import pytest

from ambulytics.llm import jaccard_join
from ambulytics.llm.exact_dedup import MAX_CHUNK, chunk_ends, drop_equal_texts, equal_text_groups
from ambulytics.llm.jaccard_join import LISTED, drop_similar_texts, similarity_groups

SCHEMA = "doc_id long, text string, id string, row long"


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(3)
    vocabulary = [f"w{k}" for k in range(400)]
    base = [" ".join(rng.choices(vocabulary, k=rng.choice([3, 8, 60, 200]))) for _ in range(60)]
    passage = " ".join(rng.choices(vocabulary, k=40))
    found = []
    for text in base:
        found.append(text)
        for _ in range(rng.choice([0, 0, 1, 6])):
            own = text.split()
            for _ in range(rng.randrange(4)):
                own[rng.randrange(len(own))] = rng.choice(vocabulary)
            found.append(" ".join(own))
        if rng.random() < 0.4:
            found.append(text + " " + passage)
    return [*found, found[0].upper(), found[5].replace(" ", "\n "), None, "", " \t", "solo"]


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame([(k, t, "other", 7) for k, t in enumerate(texts)], SCHEMA)


def test_chunks_cover_the_text_and_follow_its_content():
    data = random.Random(1).randbytes(300_000)
    ends = chunk_ends(data)
    assert ends[-1] == len(data) and ends == sorted(set(ends))
    assert max(b - a for a, b in zip([0, *ends], ends, strict=False)) <= MAX_CHUNK
    moved = {e - 10 for e in chunk_ends(b"0123456789" + data)}
    assert len(moved & set(ends)) > 0.9 * len(ends)
    assert chunk_ends(b"") == [0]


def test_equal_texts_match_brute_force(docs, texts):
    plain = [re.sub(r"[\x20\x09-\x0D]", "", t or "") for t in texts]
    groups = {}
    for k, t in enumerate(plain):
        groups.setdefault(t, []).append(k)
    for r in equal_text_groups(docs).collect():
        own = groups[plain[r["id"]]]
        keep = min(own, key=lambda k: (-len(texts[k] or ""), k))
        assert (r["keep_id"], r["group_size"], r["kept"]) == (keep, len(own), keep == r["id"])
        assert r["text_sha256"] == hashlib.sha256(plain[r["id"]].encode()).hexdigest()
    assert drop_equal_texts(docs).count() == len(groups)
    assert drop_equal_texts(docs).columns == docs.columns


def test_rows_that_repeat_an_id_are_copies(spark):
    rows = equal_text_groups(spark.createDataFrame([(1, "a b"), (1, "a b"), (None, "ab")], "doc_id long, text string")).collect()
    assert sorted(r["kept"] for r in rows) == [False, False, True]
    assert {r["group_size"] for r in rows} == {3} and {r["keep_id"] for r in rows} == {1}


def shingles(text):
    words = (text or "").encode().lower().split()
    return {tuple(words[k : k + 5]) for k in range(max(len(words) - 4, 1))} if words else set()


@pytest.mark.parametrize("listed", [LISTED, None])
def test_similarity_groups_match_all_pairs(docs, texts, listed):
    sets = [shingles(t) for t in texts]
    root = list(range(len(texts)))
    for i in range(len(texts)):
        for j in range(i):
            if sets[i] and 100 * len(sets[i] & sets[j]) >= 75 * len(sets[i] | sets[j]) and root[i] != root[j]:
                low, high = sorted((root[i], root[j]))
                root = [low if r == high else r for r in root]
    found = {r["id"]: r for r in similarity_groups(docs, listed=listed).collect()}
    assert [found[k]["component_id"] for k in range(len(texts))] == root
    assert [found[k]["n_shingles"] for k in range(len(texts))] == [len(s) for s in sets]
    assert drop_similar_texts(docs).count() == len(set(root))


def test_links_are_saved_before_they_are_joined_up(docs, monkeypatch, capsys):
    plans, joined_up = [], jaccard_join.connected_components

    def recorded(links):
        capsys.readouterr()
        links.explain()
        plans.append(capsys.readouterr().out)
        return joined_up(links)

    monkeypatch.setattr(jaccard_join, "connected_components", recorded)
    similarity_groups(docs)
    assert len(plans) == 2 and all("FileScan parquet" in p for p in plans)
    assert not any("MapInArrow" in p for p in plans)


def test_empty_tables(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert equal_text_groups(none).count() == similarity_groups(none).count() == 0

import hashlib
import random

import numpy as np
from pyspark.sql import functions as F

from ambulytics.llm import hard_negatives
from ambulytics.llm.centroids import cluster_vectors
from ambulytics.llm.hard_negatives import mine_negatives

SCHEMA = "vec_id long, embedding array<float>, label int, id string, cluster int"


def table(spark, vectors, labels=None):
    labels = labels or [0] * len(vectors)
    return spark.createDataFrame([(k, v, l, "other", 7) for k, (v, l) in enumerate(zip(vectors, labels, strict=True))], SCHEMA)


def lloyd(vectors, starts, rounds):
    """Plain clustering with whole numbers: cluster and squared distance per vector, and the centroids."""
    points = {k: [int(np.floor(float(np.float32(x)) * 256)) for x in v] for k, v in vectors.items()}
    centroids = [points[k] for k in starts]
    for step in range(rounds + 1):
        found = {}
        for k, p in points.items():
            distances = [sum((a - b) ** 2 for a, b in zip(p, c, strict=True)) for c in centroids]
            found[k] = distances.index(min(distances)), min(distances)
        if step < rounds:
            for c in range(len(centroids)):
                own = [points[k] for k, (cluster, _) in found.items() if cluster == c]
                centroids[c] = [sum(x) // len(own) for x in zip(*own, strict=True)] if own else centroids[c]
    return found, centroids


def test_clusters_match_a_plain_computation(spark):
    rng = random.Random(2)
    vectors = [[rng.choice([-1, 0, 1]) + rng.gauss(0, 0.2) for _ in range(4)] for _ in range(200)]
    vectors += [vectors[0]] * 70  # a very common vector
    odd = [None, [], [1.0, 2.0, 3.0], [1.0, None, 0.0, 0.0], [1.0, float("nan"), 0.0, 0.0], [1.0, float("inf"), 0.0, 0.0], [5000.0, -5000.0, 0.0, 1.0]]
    rows = table(spark, vectors + odd).repartition(5)
    order = F.sha2(F.concat(F.lit("s"), F.col("vec_id").cast("string")), 256)
    kept = {k: v for k, v in enumerate(vectors + odd) if k < len(vectors) or k == len(vectors) + 6}
    starts = sorted(kept, key=lambda k: hashlib.sha256(f"s{k}".encode()).hexdigest())[:9]
    expected, centroids = lloyd(kept, starts, 3)
    found = {r["id"]: r for r in cluster_vectors(rows, order, 9, 3, 4).collect()}
    assert {k: (r["cluster"], r["distance"]) for k, r in found.items()} == expected
    for r in found.values():
        assert r["cluster_inertia"] == sum(d for c, d in expected.values() if c == r["cluster"])
        assert r["inertia"] == sum(d for _, d in expected.values())
        assert r["centroid_sha256"] == hashlib.sha256(",".join(map(str, centroids[r["cluster"]])).encode()).hexdigest()


def test_few_or_no_vectors(spark):
    rows = table(spark, [[0.5, 1.0], [0.5, 1.0], [-2.0, 0.0]])
    found = cluster_vectors(rows, F.col("vec_id"), 5, 2, 2).collect()
    assert sorted((r["id"], r["cluster"], r["distance"]) for r in found) == [(0, 0, 0), (1, 0, 0), (2, 2, 0)]
    assert cluster_vectors(rows.limit(0), F.col("vec_id"), 5, 2, 2).count() == 0


def all_negatives(rows, wanted=5):
    """Every anchor against every row: the expected rows of mine_negatives for anchors whose id ends in 0."""
    points = {(k, l, tuple(int(np.floor(float(np.float32(x)) * 256)) for x in v)) for k, v, l in rows}
    expected = set()
    for k, label, v in points:
        if k % 10:
            continue
        scored = sorted((-sum(a * b for a, b in zip(v, w, strict=True)), j, l) for j, l, w in points if j != k)
        for score, j, _ in [x for x in scored if x[2] == label][:wanted]:
            near = [x for x in scored if x[2] != label and -80 * score <= -100 * x[0] <= -100 * score][:wanted]
            expected |= {(k, j, rank, n[1], -score, -n[0]) for rank, n in enumerate(near, 1)}
    return expected


def test_negatives_match_a_comparison_of_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(hard_negatives, "ANCHORS_PER_BLOCK", 25)
    monkeypatch.setattr(hard_negatives, "ROWS_PER_INDEX", 64)
    rng = random.Random(5)
    centers = [[rng.gauss(0, 1) for _ in range(40)] for _ in range(4)]
    rows = []
    for k in range(300):
        center = rng.randrange(4)
        near = [x * rng.choice([0.5, 1, 1]) + rng.gauss(0, 0.3) for x in centers[center]]
        rows.append((k, near, (center + (rng.random() < 0.3)) % 4))
    rows += [(k, rows[0][1], k % 2) for k in range(300, 420)]  # a very common vector with two labels
    rows += [(420, [0.0] * 40, 0), (421, [-x for x in rows[10][1]], 3), rows[7]]
    odd = [(500, None, 1), (510, rows[0][1], None), (520, [float("nan")] * 40, 1), (530, [None] * 40, 1)]
    found = mine_negatives(
        spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>, label int").withColumns({"id": F.lit("x"), "vector": F.lit(0)}).repartition(3),
        F.col("vec_id") % 10 == 0,
    )
    got = [tuple(r) for r in found.collect()]
    assert len(got) == len(set(got)) > 500
    assert set(got) == all_negatives(rows)
    assert mine_negatives(spark.createDataFrame(odd, "vec_id long, embedding array<float>, label int"), F.lit(True)).count() == 0


def test_short_vectors_count_as_filled_with_zeros(spark):
    rows = [(0, [1.0], 0), (1, [1.0, 5.0], 0), (2, [0.9, 1.0], 1)]
    found = mine_negatives(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int"), F.col("vec_id") == 0).collect()
    assert [tuple(r) for r in found] == [(0, 1, 1, 2, 65536, 230 * 256)]


def test_left_out_dimensions_never_hide_a_pair():
    rng = np.random.default_rng(3)
    rows, vectors = rng.integers(-90, 90, (300, 64)), rng.integers(-90, 90, (50, 64))
    norms = np.sqrt(np.pad(np.cumsum(vectors.astype(float) ** 2, axis=1), ((0, 0), (1, 0))))
    thresholds = np.full(50, 70_000)
    index = hard_negatives.DimensionIndex(rows, (thresholds / norms[:, -1]).min())
    assert index.starts.max() > 0
    a, b, score = index.reaching(vectors, norms, thresholds)
    whole = vectors @ rows.T
    assert set(zip(a, b, score, strict=True)) == {(i, j, whole[i, j]) for i, j in zip(*np.nonzero(whole >= 70_000), strict=True)}

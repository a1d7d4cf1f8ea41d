import random

from ambulytics.llm import components


def roots_of(edges):
    root = {x: x for e in edges for x in e}
    changed = True
    while changed:
        changed = False
        for a, b in edges:
            low = min(root[a], root[b])
            if (root[a], root[b]) != (low, low):
                root[a] = root[b] = low
                changed = True
    return {(a, b) for a, b in root.items() if a != b}


def found(spark, edges, partitions):
    rows = spark.createDataFrame(edges, "a long, b long").repartition(partitions)
    result = [tuple(r) for r in components.connected_components(rows).collect()]
    assert len(result) == len(set(result))
    return set(result)


def test_random_graph_a_long_path_and_a_busy_node_over_many_blocks(spark):
    rng = random.Random(5)
    path = list(range(1000, 1060))
    rng.shuffle(path)
    edges = [(rng.randrange(300), rng.randrange(300)) for _ in range(180)]
    edges += list(zip(path, path[1:], strict=False)) + [(2000, k) for k in range(2001, 2100)]
    edges += edges[:20] + [(b, a) for a, b in edges[20:40]] + [(7, 7)]
    assert found(spark, edges, 12) == roots_of(edges)


def test_no_edges(spark):
    assert found(spark, [], 1) == set()
    assert found(spark, [(3, 3)], 1) == set()

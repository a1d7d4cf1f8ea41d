from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F

from ambulytics.operators.keys import dense_sequence


def test_dense_sequence_equals_global_row_number(spark):
    df = spark.range(0, 5000, 1, 7).select((F.col("id") * 7919 % 5000).alias("v"), (F.col("id") % 3).alias("w"))
    out = dense_sequence(df, ["w", "v"], "k", num_partitions=5)
    expected = out.withColumn("rn", F.row_number().over(Window.orderBy("w", "v")))
    assert expected.where("rn != k").count() == 0
    assert out.agg(F.min("k"), F.max("k"), F.countDistinct("k")).first() == (1, 5000, 5000)


@settings(max_examples=8, deadline=None)
@given(st.lists(st.one_of(st.none(), st.integers(-5, 5)), min_size=0, max_size=40), st.integers(1, 6))
def test_dense_sequence_any_input_partitioning(spark, values, parts):
    df = spark.createDataFrame([(v, i) for i, v in enumerate(values)], "v int, i int").repartition(parts)
    rows = dense_sequence(df, ["v", "i"], "k", num_partitions=parts).collect()
    got = [(r.v, r.i) for r in sorted(rows, key=lambda r: r.k)]
    # Nulls first, then ascending.
    expected = sorted(((v, i) for i, v in enumerate(values)), key=lambda t: (t[0] is not None, t[0] if t[0] is not None else 0, t[1]))
    assert got == expected
    assert sorted(r.k for r in rows) == list(range(1, len(values) + 1))


def test_dense_sequence_over_joined_shuffled_input(spark):
    left = spark.range(0, 3000, 1, 5).select((F.col("id") % 997).alias("k"), F.col("id").alias("v"))
    right = spark.range(0, 997, 1, 3).select(F.col("id").alias("k"), (F.col("id") * 31 % 7).alias("g"))
    joined = left.join(right, "k", "left").repartition(6, "g")
    out = dense_sequence(joined, ["g", "v", "k"], "n", num_partitions=4)
    expected = out.withColumn("rn", F.row_number().over(Window.orderBy("g", "v", "k")))
    assert expected.where("rn != n").count() == 0


def test_dense_rank_within_equals_window_dense_rank(spark):
    import random

    rnd = random.Random(7)
    rows = [(rnd.choice(["a", "b", None, "c"]), rnd.choice([None, 1, 2, 2, 3, 5, 8, 8])) for _ in range(400)]
    df = spark.createDataFrame(rows, "g string, v int").repartition(5)
    from ambulytics.operators.keys import dense_rank_within

    got = dense_rank_within(df, ["g"], F.col("v").desc_nulls_last(), "v", "r")
    expected = got.withColumn("e", F.dense_rank().over(Window.partitionBy("g").orderBy(F.col("v").desc_nulls_last())))
    assert got.count() == 400
    assert expected.where("e != r").count() == 0


def test_numbering_a_feed_twice_gives_the_same_keys(spark, data_dir):
    import os

    from ambulytics.plans.star import FACT_ORDER, StarModel
    from ambulytics.sources.feeds import read_feed

    folder = os.path.join(data_dir, "sf0.01")
    rows = StarModel(read_feed(spark, folder, "incidents"), read_feed(spark, folder, "hospitals"), checkpoint=True).fact_rows
    cols = ["incident_id", "event_ts", "metadata_json", "k"]
    small = dense_sequence(rows, FACT_ORDER, "k").select(*cols)
    large = dense_sequence(rows, FACT_ORDER, "k").select(*cols)
    assert small.exceptAll(large).count() == 0 and large.exceptAll(small).count() == 0


def test_dense_rank_of_nulls_and_ties(spark):
    from ambulytics.operators.keys import dense_rank_within

    df = spark.createDataFrame([("a", 3), ("a", 3), ("a", 1), (None, None), (None, 2)], "g string, v int")
    from collections import Counter

    got = Counter((r.g, r.v, r.r) for r in dense_rank_within(df, ["g"], F.col("v").desc_nulls_last(), "v", "r").collect())
    assert got == Counter([("a", 3, 1), ("a", 3, 1), ("a", 1, 2), (None, None, 2), (None, 2, 1)])

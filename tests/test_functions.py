import datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from ambulytics.functions.jsonvalue import json_is_usable, json_scalar_text, json_text, strict_json
from ambulytics.functions.measures import rate_half_up, round_half_even
from ambulytics.functions.timestamps import (
    as_instant,
    as_wall_clock,
    parse_feed_timestamp,
    response_minutes,
    shift_key,
)
from ambulytics.operators.governance import masked_cost


def one_column(spark, values, ddl="v string"):
    return spark.createDataFrame([(v,) for v in values], ddl)


def test_feed_timestamp_layout(spark):
    # Made-up time texts, malformed on purpose.
    cases = {
        "2020-1-5 8:15:00": datetime.datetime(2020, 1, 5, 8, 15),
        "2026-01-05 08:15:59": datetime.datetime(2026, 1, 5, 8, 15, 59),
        "2024-02-29 23:59:59": datetime.datetime(2024, 2, 29, 23, 59, 59),
        "2026-02-30 01:00:00": None,
        "2026-01-05 24:00:00": None,
        "2026-01-05 08:60:00": None,
        "2026-01-05 08:15:60": None,
        "2026-001-05 08:15:00": None,
        "2026-01-05T08:15:00Z": None,
        "2026-03-14 08:15:00.250": None,
        " 2026-01-05 08:15:00": None,
        "05/01/2026 08:15": None,
        "yesterday": None,
        "": None,
        None: None,
    }
    got = dict(one_column(spark, list(cases)).select("v", parse_feed_timestamp("v")).collect())
    assert got == cases


def test_parse_ignores_session_zone(spark):
    # 02:30 does not exist on this day in Los Angeles; a zone-less parse keeps it.
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        df = one_column(spark, ["2026-03-08 02:30:00"]).select(parse_feed_timestamp("v").alias("t"))
        row = df.select("t", as_wall_clock(as_instant("t")).alias("back")).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert row["t"] == datetime.datetime(2026, 3, 8, 2, 30)
    assert row["back"] == row["t"]


def test_response_minutes_truncate_toward_zero(spark):
    start = datetime.datetime(2026, 1, 1, 10, 0, 0)
    ends = [2400, 2459, 2460, -90, 0]
    df = spark.createDataFrame([(start, start + datetime.timedelta(seconds=s)) for s in ends], "s timestamp_ntz, e timestamp_ntz")
    got = [r[0] for r in df.select(response_minutes("s", "e")).collect()]
    assert got == [40, 40, 41, -1, 0]


def test_shift_boundaries(spark):
    hours = [(0, 0), (7, 59), (8, 0), (15, 59), (16, 0), (23, 59)]
    df = spark.createDataFrame([(datetime.datetime(2026, 1, 1, h, m),) for h, m in hours], "t timestamp_ntz")
    assert [r[0] for r in df.select(shift_key("t")).collect()] == [1, 1, 2, 2, 3, 3]


# Made-up JSON texts; the unusable ones are corrupted on purpose.
@pytest.mark.parametrize(
    "text, usable",
    [
        ('{"source": "911", "language": "en"}', True),
        (' {"a": 1} ', True),
        ("[1, 2]", True),
        ("null", True),
        ('"x"', True),
        ('{"a": 1, "A": 2}', True),
        ('{"a": 1, "a": 2}', False),
        ('{"b": {"a": 1, "a": 2}}', False),
        ('{"source": "911", "language": "en"', False),
        ('{"a": 1} x', False),
        ('{"a": 1}{"b": 2}', False),
        ('{"a": 1}, {"b": 2}', False),
        ("1] , [2", False),
        ("1} , {\"x\": 2", False),
        ("source=911;language=en", False),
        ("NaN", False),
        ("", False),
        (None, False),
    ],
)
def test_json_usable(spark, text, usable):
    row = one_column(spark, [text]).select(json_is_usable("v"), strict_json("v").isNotNull()).first()
    assert row[0] is usable
    assert row[1] is usable


def test_json_scalar_text(spark):
    texts = ['{"source": 911}', '{"source": "911"}', '{"Source": "911"}', '{"source": null}', '{"source": " 911 "}', "[1]", '{"source": {"a": 1}}']
    df = one_column(spark, texts).select(json_scalar_text(F.try_parse_json("v"), "$.source"))
    assert [r[0] for r in df.collect()] == ["911", "911", None, None, " 911 ", None, None]


def test_rate_half_up_from_exact_fraction(spark):
    pairs = [(57, 800), (1, 3), (2, 3), (1, 8), (0, 5), (3, 0), (5, 20000 * 5)]
    df = spark.createDataFrame(pairs, "b long, n long").select(rate_half_up("b", "n"))
    assert [r[0] for r in df.collect()] == [0.0713, 0.3333, 0.6667, 0.125, 0.0, None, 0.0001]


def test_round_half_even(spark):
    df = spark.createDataFrame([(0.125,), (0.135,), (2.5,)], "x double").select(round_half_even("x", 2), round_half_even("x", 0))
    assert [tuple(r) for r in df.collect()] == [(0.12, 0.0), (0.14, 0.0), (2.5, 2.0)]


def test_masked_cost_rounds_halves_away_from_zero(spark):
    costs = [Decimal("249.99"), Decimal("250.00"), Decimal("-250.00"), None, Decimal("9999999999.99")]
    df = spark.createDataFrame([(c,) for c in costs], "c decimal(12,2)")
    analyst = [r[0] for r in df.select(masked_cost("c", "ER_ANALYST")).collect()]
    assert analyst == [Decimal("200.00"), Decimal("300.00"), Decimal("-300.00"), None, Decimal("10000000000.00")]
    admin = [r[0] for r in df.select(masked_cost("c", "ER_ADMIN")).collect()]
    assert admin == costs
    with pytest.raises(ValueError):
        masked_cost("c", "ER_GUEST")


def test_json_numbers_are_given_in_plain_decimal(spark):
    texts = ['{"v": 9.11e2}', '{"v": 1e10}', '{"v": 911}', '{"v": 1.50}', '{"v": "9.11e2"}', '{"v": 2.5e-1}', '{"v": null}', "{}"]
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select(json_scalar_text(strict_json("t"), "$.v"), json_text(strict_json("t"), "$.v"))
    scalars, values = zip(*rows.collect(), strict=True)
    assert scalars[:3] == ("911", "10000000000", "911") and scalars[4:] == ("9.11e2", "0.25", None, None)
    assert values == scalars


def test_very_large_and_small_json_numbers_are_plain_too(spark):
    texts = {"1e25": "1" + "0" * 25, "-1.2345e22": "-12345" + "0" * 18, "1.5e-12": "0.0000000000015", "-2.50e-3": "-0.0025", "1.2345678e3": "1234.5678", "1e308": "1" + "0" * 308, "12345678.25e0": "12345678.25"}
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select("t", json_scalar_text(F.try_parse_json(F.concat(F.lit('{"v": '), "t", F.lit("}"))), "$.v").alias("v"))
    assert {r["t"]: r["v"] for r in rows.collect()} == texts

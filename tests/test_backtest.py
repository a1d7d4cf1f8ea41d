import datetime

from sample import sample_hospitals

from ambulytics.plans.forecast import backtest_volume_forecast

START = datetime.date(2026, 1, 1)


def backtest(spark, rows):
    totals = spark.createDataFrame([(h, START + datetime.timedelta(days=d), n) for h, d, n in rows], "hospital_id string, full_date date, incidents bigint")
    return {(r["hospital_id"], (r["forecast_date"] - START).days): tuple(r)[2:] for r in backtest_volume_forecast(totals, sample_hospitals(spark)).collect()}


def test_predictions_use_earlier_incidents_only(spark):
    weekly = [("H001", d, 10 if d % 7 < 5 else 3) for d in range(140)]
    # The second hospital is new in the test dates; the third has been quiet for weeks; one is in no hospital list.
    others = [("H002", 130, 4), ("H003", 2, 126), (None, 0, 1), ("H999", 139, 5)]
    found = backtest(spark, weekly + others)
    assert len(found) == 3 * 14 and {d for _, d in found} == set(range(126, 140))
    for day in range(126, 140):
        actual, baseline, predicted = found["H001", day]
        assert actual == (10 if day % 7 < 5 else 3) and baseline == 8 and abs(predicted - actual) < abs(baseline - actual)
        assert found["H002", day] == (4 if day == 130 else 0, 0, 0)
        assert found["H003", day][:2] == (0, 1) and found["H003", day][2] == 0
    changed = backtest(spark, [(h, d, n * 9 if d >= 126 else n) for h, d, n in weekly + others])
    assert {k: v[1:] for k, v in changed.items()} == {k: v[1:] for k, v in found.items()}
    assert backtest(spark, []) == {}

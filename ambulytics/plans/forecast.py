"""Daily incident volume forecast per hospital.

A seasonal level model, fitted per hospital with ordinary aggregations:

* daily counts are completed with zero-count days from the hospital's first
  incident to the last date of any hospital, so a quiet month lowers the level
  (a date spine per hospital, bounded by the calendar, not by the rows);
* the level is the mean daily count over the most recent ``level_days``;
* each weekday's factor is that weekday's mean over the history divided by
  the overall mean, shrunk toward 1 by ``smoothing`` pseudo-weeks;
* the forecast for each of the ``horizon_days`` after the last date is level x factor.
"""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def daily_counts(totals: DataFrame, key: str = "hospital_id", last: datetime.date | None = None) -> DataFrame:
    """Incidents per key and date, with explicit zero rows for quiet days from each key's first date to ``last``.

    ``totals`` hold key, full_date and incidents, none of them after ``last``, which is their last date by default; they are read twice.
    """
    counts = totals.groupBy(key, "full_date").agg(F.sum("incidents").alias("incidents"))
    last = F.lit(last or totals.agg(F.max("full_date")).first()[0]).cast("date")
    firsts = counts.groupBy(key).agg(F.min("full_date").alias("first"))
    spine = firsts.select(key, F.explode(F.sequence("first", last)).alias("full_date"))
    return spine.join(counts, [key, "full_date"], "left").select(
        key, "full_date", F.coalesce("incidents", F.lit(0)).cast("long").alias("incidents")
    )


def fit_and_forecast(
    daily: DataFrame,
    key: str = "hospital_id",
    horizon_days: int = 14,
    level_days: int = 28,
    smoothing: float = 26.0,
) -> DataFrame:
    """Forecast rows: key, forecast_date, day_of_week, predicted_incidents, level, weekday_factor."""
    last_day = Window.partitionBy(key)
    scored = daily.withColumn("last", F.max("full_date").over(last_day)).withColumn(
        "dow", F.dayofweek("full_date")
    )
    level = scored.where(F.datediff("last", "full_date") < level_days).groupBy(key).agg(
        F.avg("incidents").alias("level"), F.max("last").alias("last")
    )
    overall = scored.groupBy(key).agg(F.avg("incidents").alias("overall"))
    by_dow = scored.groupBy(key, "dow").agg(F.sum("incidents").alias("s"), F.count(F.lit(1)).alias("n"))
    factors = by_dow.join(overall, key).select(
        key,
        "dow",
        F.coalesce(
            F.try_divide(
                (F.col("s") + F.lit(smoothing) * F.col("overall")) / (F.col("n") + F.lit(smoothing)),
                F.col("overall"),
            ),
            F.lit(1.0),
        ).alias("weekday_factor"),
    )
    future = level.select(
        key, "level", F.explode(F.sequence(F.date_add("last", 1), F.date_add("last", horizon_days))).alias("forecast_date")
    ).withColumn("dow", F.dayofweek("forecast_date"))
    return (
        future.join(factors, [key, "dow"], "left")
        .withColumn("weekday_factor", F.coalesce("weekday_factor", F.lit(1.0)))
        .select(
            key,
            "forecast_date",
            F.date_format("forecast_date", "EEEE").alias("day_of_week"),
            (F.col("level") * F.col("weekday_factor")).alias("predicted_incidents"),
            "level",
            "weekday_factor",
        )
    )


def backtest(daily: DataFrame, key: str = "hospital_id", holdout_days: int = 14, **model) -> DataFrame:
    """Mean absolute error per key over the last ``holdout_days``, for the model and a flat-mean baseline."""
    last = daily.groupBy(key).agg(F.max("full_date").alias("last"))
    marked = daily.join(last, key).withColumn(
        "held_out", F.datediff("last", "full_date") < holdout_days
    )
    train = marked.where(~F.col("held_out")).select(key, "full_date", "incidents")
    test = marked.where("held_out").select(key, F.col("full_date").alias("forecast_date"), "incidents")
    forecast = fit_and_forecast(train, key, horizon_days=holdout_days, **model)
    baseline = train.groupBy(key).agg(F.avg("incidents").alias("baseline"))
    return (
        test.join(forecast.select(key, "forecast_date", "predicted_incidents"), [key, "forecast_date"])
        .join(baseline, key)
        .groupBy(key)
        .agg(
            F.avg(F.abs(F.col("predicted_incidents") - F.col("incidents"))).alias("model_mae"),
            F.avg(F.abs(F.col("baseline") - F.col("incidents"))).alias("baseline_mae"),
            F.count(F.lit(1)).alias("days"),
        )
    )


def backtest_volume_forecast(totals: DataFrame, hospitals: DataFrame, test_days: int = 14) -> DataFrame:
    """What the forecast would have said for the last ``test_days`` dates, from earlier incidents alone, and what happened.

    One row per hospital and test date. ``totals`` hold hospital_id, full_date and incidents of all hospitals, and are read
    several times. The baseline is the hospital's mean over all earlier dates. Hospitals without earlier incidents are
    predicted none.
    """
    columns = "hospital_id string, forecast_date date, actual_incidents bigint, baseline_incidents double, predicted_incidents double"
    first, latest = totals.agg(F.min("full_date"), F.max("full_date")).first()
    if latest is None:
        return totals.sparkSession.createDataFrame([], columns)
    known_until = latest - datetime.timedelta(days=test_days)
    earlier = totals.where(F.col("full_date") <= F.lit(known_until))
    days = max((known_until - first).days + 1, 1)
    means = earlier.groupBy("hospital_id").agg((F.sum("incidents") / days).alias("baseline"))
    predicted = fit_and_forecast(daily_counts(earlier, last=known_until), horizon_days=test_days)
    actual = totals.select("hospital_id", F.col("full_date").alias("forecast_date"), "incidents")
    dates = F.explode(F.sequence(F.lit(known_until + datetime.timedelta(days=1)), F.lit(latest)))
    rows = hospitals.select("hospital_id", dates.alias("forecast_date"))
    return (
        rows.join(actual, ["hospital_id", "forecast_date"], "left")
        .join(means, "hospital_id", "left")
        .join(predicted.select("hospital_id", "forecast_date", "predicted_incidents"), ["hospital_id", "forecast_date"], "left")
        .select(
            "hospital_id",
            "forecast_date",
            F.coalesce("incidents", F.lit(0)).cast("long").alias("actual_incidents"),
            F.coalesce("baseline", F.lit(0.0)).alias("baseline_incidents"),
            F.greatest(F.coalesce("predicted_incidents", F.lit(0.0)), F.lit(0.0)).alias("predicted_incidents"),
        )
    )

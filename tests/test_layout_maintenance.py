import datetime
import glob
import os

import pytest
from pyspark.sql import functions as F

from ambulytics import session
from ambulytics.operators import layout
from ambulytics.operators.keys import dense_sequence
from ambulytics.plans import jobs, maintenance
from ambulytics.plans.core import audit_time, core_fact, core_rows
from ambulytics.plans.reports import daily_hospital_metrics
from ambulytics.plans.star import StarModel
from ambulytics.sources.sinks import append_to_table, publish, write_parquet
from sample import incident_row, sample_hospitals, sample_incidents

LOADED = datetime.datetime(2026, 7, 1)


def test_month_boundaries_and_pruned_range_read(spark, scratch):
    rows = [
        (1, datetime.datetime(2026, 1, 31, 23, 59, 59)),
        (2, datetime.datetime(2026, 2, 1, 0, 0, 0)),
        (3, datetime.datetime(2026, 3, 15, 12, 0, 0)),
        (4, datetime.datetime(2025, 12, 31, 0, 0, 0)),
    ]
    df = layout.with_month(spark.createDataFrame(rows, "response_key long, incident_ts timestamp_ntz"))
    assert [r.incident_month for r in df.orderBy("response_key").collect()] == [202601, 202602, 202603, 202512]
    layout.write_partitioned(df, scratch + "/m", "incident_month")
    jan = layout.read_time_range(spark, scratch + "/m", datetime.datetime(2026, 1, 1), datetime.datetime(2026, 2, 1))
    assert [r.response_key for r in jan.collect()] == [1]
    plan = jan._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters" in plan and "incident_month" in plan
    assert layout.month_bounds(datetime.datetime(2026, 1, 10), datetime.datetime(2026, 3, 1)) == (202601, 202602)
    spanning = layout.read_time_range(spark, scratch + "/m", datetime.datetime(2026, 1, 31, 23, 0), datetime.datetime(2026, 3, 15, 12, 0))
    assert sorted(r.response_key for r in spanning.collect()) == [1, 2]


def test_clustered_and_lookup_layouts_keep_rows(spark, scratch):
    model = StarModel(sample_incidents(spark), sample_hospitals(spark))
    fact = core_fact(model.valid, LOADED)
    layout.write_clustered(fact, scratch + "/c", ["event_date", "hospital_id", "incident_type"], files=3)
    back = spark.read.parquet(scratch + "/c")
    assert sorted(map(tuple, back.select(*fact.columns).collect())) == sorted(map(tuple, fact.collect()))
    layout.write_for_lookup(fact, scratch + "/l", ["hospital_id", "incident_type"], files=2)
    found = layout.lookup(spark, scratch + "/l", {"hospital_id": "H001", "incident_type": "Trauma"}).collect()
    assert [r.incident_id for r in found] == [1006]
    assert layout.lookup(spark, scratch + "/l", {"hospital_id": "h001", "incident_type": "Trauma"}).count() == 0
    assert layout.lookup(spark, scratch + "/l", {"hospital_id": None, "incident_type": "Trauma"}).count() == 0


def test_snapshot_is_independent(spark, scratch):
    model = StarModel(sample_incidents(spark), sample_hospitals(spark))
    write_parquet(core_fact(model.valid, LOADED), scratch + "/src")
    src = publish(spark, "snap_core", "core_fact", scratch + "/src")
    snap = layout.snapshot_table(spark, src, "snap_core.core_fact_copy", scratch + "/snap")
    before = sorted(map(tuple, snap.collect()))
    write_parquet(core_fact(model.valid, LOADED).limit(3), scratch + "/src", mode="overwrite")
    spark.catalog.refreshTable(src)
    assert spark.table(src).count() == 3
    assert sorted(map(tuple, spark.table("snap_core.core_fact_copy").collect())) == before
    spark.sql("DROP TABLE snap_core.core_fact_copy")
    assert spark.table(src).count() == 3


def test_partial_refresh_equals_full(spark, scratch):
    late = [incident_row(900, 6, 9, "H002", "Fall", 2, 5, 50, 100, "911")]  # low id, old date
    new = [incident_row(2000, 5, 16, "H001", "Fall", 2, 5, 50, 100, "911"), incident_row(2001, 12, 9, "H003", "Burn", 1, 3, 20, 100, "911")]
    model = StarModel(sample_incidents(spark, late + new), sample_hospitals(spark))
    rows = core_rows(model.valid, LOADED)
    cutoff = maintenance.exact_median(sample_incidents(spark, late + new), "incident_id")
    assert cutoff == 1006.0
    store = f"mart.metrics_{os.path.basename(scratch).replace('-', '_')}"
    columns = daily_hospital_metrics(rows).columns

    def stored():
        return sorted(map(tuple, spark.table(store).select(*columns).collect()))

    def files():
        return {f for f in spark.table(store).inputFiles() if "event_date=2026-01-07" in f}

    maintenance.store_daily_metrics(rows.where(F.col("incident_id") <= cutoff), store)
    untouched = files()
    arrived = rows.where(F.col("incident_id") > cutoff)
    for _ in range(2):
        maintenance.refresh_daily_metrics(rows, arrived, store)
        assert stored() == sorted(map(tuple, daily_hospital_metrics(rows).collect()))
        assert untouched and files() == untouched
    # A correction moves every incident of one date away: the date is gone for every reader.
    gone = datetime.date(2026, 1, 12)
    left = rows.where(F.col("event_date") != gone)
    folder = os.path.dirname(next(f for f in spark.table(store).inputFiles() if f"event_date={gone}" in f)).removeprefix("file://")
    maintenance.refresh_daily_metrics(left, rows.where(F.col("event_date") == gone), store)
    assert stored() == sorted(map(tuple, daily_hospital_metrics(left).collect()))
    assert not os.path.exists(folder) and files() == untouched


@pytest.mark.parametrize("zone", ["UTC", "America/Los_Angeles"])
def test_time_ranges_and_audit_times_do_not_depend_on_the_session_zone(spark, scratch, zone):
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        times = spark.createDataFrame([("2026-02-14 16:24:00",), ("2026-02-15 00:00:00",), ("2026-03-31 23:59:59",), ("2026-04-01 00:00:00",)], "t string")
        fact = layout.with_month(times.select(F.col("t").cast("timestamp_ntz").alias("incident_ts")))
        layout.write_partitioned(fact, scratch + "/m", "incident_month")
        found = layout.read_time_range(spark, scratch + "/m", datetime.datetime(2026, 2, 15), datetime.datetime(2026, 4, 1))
        assert sorted(r[0] for r in found.select(F.col("incident_ts").cast("string")).collect()) == ["2026-02-15 00:00:00", "2026-03-31 23:59:59"]
        assert spark.range(1).select(audit_time(datetime.datetime(2026, 7, 1)).cast("string")).first()[0] == "2026-07-01 00:00:00"
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_a_busy_month_and_a_busy_hospital_get_several_files(spark, scratch):
    rows = spark.range(8000).select(
        "id", F.when(F.col("id") % 50 == 0, 202602).otherwise(202601).alias("month"), F.when(F.col("id") % 40 == 0, F.lit("H2")).otherwise(F.lit("H1")).alias("hospital_id")
    )
    layout.write_partitioned(rows, scratch + "/m", "month")
    assert len(glob.glob(scratch + "/m/month=202601/*.parquet")) >= 3
    layout.write_for_lookup(rows, scratch + "/l", ["hospital_id"], files=4)
    names = [spark.read.parquet(f).select("hospital_id").distinct().collect() for f in glob.glob(scratch + "/l/*.parquet")]
    assert sum(any(r[0] == "H1" for r in n) for n in names) >= 3
    assert layout.lookup(spark, scratch + "/l", {"hospital_id": "H2"}).count() == 200


def test_landing_twice_keeps_every_row_twice_and_labels_survive_a_reload(spark, scratch):
    name = f"t_{os.path.basename(scratch).replace('-', '_')}"
    rows = spark.createDataFrame([(1, "a"), (2, None)], "id long, v string")
    for times in (1, 2):
        assert spark.table(append_to_table(rows, "landing_test", name)).count() == 2 * times
    rows.write.parquet(scratch + "/one")
    rows.limit(1).write.parquet(scratch + "/two")
    table = publish(spark, "landing_test", name + "_p", scratch + "/one")
    spark.sql(f"ALTER TABLE {table} SET TBLPROPERTIES ('classification' = 'it''s restricted')")
    before = spark.sql(f"SHOW TBLPROPERTIES {table} ('classification')").first()["value"]
    publish(spark, "landing_test", name + "_p", scratch + "/two", rows.schema)
    assert spark.table(table).count() == 1
    assert spark.sql(f"SHOW TBLPROPERTIES {table} ('classification')").first()["value"] == before


def test_exact_median_even_and_odd(spark):
    assert maintenance.exact_median(spark.createDataFrame([(v,) for v in [5, 1, 3]], "x long"), "x") == 3.0
    assert maintenance.exact_median(spark.createDataFrame([(v,) for v in [4, 1, 3, 10, None]], "x long"), "x") == 3.5
    assert maintenance.exact_median(spark.createDataFrame([], "x long"), "x") is None


def test_incremental_load_appends_only_newer(spark, scratch):
    model = StarModel(sample_incidents(spark, [incident_row(2000, 6, 8, "H001", "Fall", 2, 5, 30, 100, "911")]), sample_hospitals(spark))
    valid = model.valid
    out = maintenance.incremental_core_load(
        spark, valid.where("incident_id <= 1005"), valid.where("incident_id > 1005"), scratch + "/core", LOADED
    ).collect()
    loaded = {r.incident_id: r.loaded for r in out}
    # 2000 happened before the newest stored incident (1005, Jan 6 12:15): a late arrival.
    assert loaded == {1006: True, 1007: True, 1008: True, 1009: True, 1010: True, 2000: False}
    store = spark.read.parquet(scratch + "/core")
    keys = {r.incident_id: r.response_key for r in store.collect()}
    assert sorted(keys) == [1001, 1002, 1003, 1004, 1005, 1006, 1007, 1008, 1009, 1010]
    assert [keys[i] for i in (1001, 1002, 1003, 1004, 1005)] == [1, 2, 3, 4, 5]
    assert sorted(keys[i] for i in (1006, 1007, 1008, 1009, 1010)) == [6, 7, 8, 9, 10]


def test_day_partitioned_fact_round_trips_and_prunes(spark, scratch):
    import json

    model = StarModel(sample_incidents(spark), sample_hospitals(spark))
    fact = model.fact()
    layout.write_partitioned(fact, scratch + "/d", "date_key")
    back = spark.read.parquet(scratch + "/d").select(*fact.columns)

    def rows(df):
        return sorted(tuple(json.loads(v) if c == "metadata_json" else v for c, v in zip(df.columns, r)) for r in df.collect())

    assert rows(back) == rows(fact)
    one = spark.read.parquet(scratch + "/d").where("date_key = 20260105")
    assert sorted(r.incident_id for r in one.collect()) == [1001, 1002, 1003]
    plan = one._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(date_key" in plan and "(date_key#" in plan


def test_core_fact_agrees_with_star_fact(spark):
    model = StarModel(sample_incidents(spark, [incident_row(4000, 12, 9, "H999", "Trauma", 4, 9, 41, 700, "911")]), sample_hospitals(spark))
    star = {r.response_key: r for r in model.fact().collect()}
    core = {r.response_key: r for r in core_fact(model.valid, LOADED).collect()}
    assert sorted(star) == sorted(core) == list(range(1, 12))
    for k, s in star.items():
        c = core[k]
        assert (c.incident_id, c.response_duration_minutes, c.sla_breach_flag, c.cost_usd, c.metadata) == (
            s.incident_id, s.response_duration_minutes, s.is_breach_sla, s.cost_usd, s.metadata_json
        )
        assert c.load_ts == LOADED and c.event_date.strftime("%Y%m%d") == str(s.date_key)
    assert core[11].hospital_id == "H999" and star[11].hospital_key is None


def test_clustered_files_are_sorted_and_disjoint(spark, scratch):
    import glob

    import pyarrow.parquet as pq

    extra = [incident_row(8000 + i, 1 + i % 28, 9, ("H001", "H002", "H003")[i % 3], "Fall", 2, 5, 30, 100, "911") for i in range(300)]
    model = StarModel(sample_incidents(spark, extra), sample_hospitals(spark))
    layout.write_clustered(core_fact(model.valid, LOADED), scratch + "/c", ["event_date", "hospital_id", "incident_type"], files=4)
    ranges = []
    for f in sorted(glob.glob(scratch + "/c/*.parquet")):
        t = pq.read_table(f, columns=["event_date", "hospital_id", "incident_type"]).to_pylist()
        keys = [(r["event_date"], r["hospital_id"], r["incident_type"]) for r in t]
        assert keys == sorted(keys)
        if keys:
            ranges.append((keys[0], keys[-1]))
    ranges.sort()
    assert len(ranges) >= 2
    assert all(a[1] <= b[0] for a, b in zip(ranges, ranges[1:]))


def test_lookup_pushes_equality_filters_to_the_scan(spark, scratch):
    model = StarModel(sample_incidents(spark), sample_hospitals(spark))
    layout.write_for_lookup(core_fact(model.valid, LOADED), scratch + "/l", ["hospital_id", "incident_type"], files=2)
    plan = layout.lookup(spark, scratch + "/l", {"hospital_id": "H001", "incident_type": "Trauma"})._jdf.queryExecution().executedPlan().toString()
    # The plan text is abbreviated; the visible part names both pushed columns.
    assert "PushedFilters: [IsNotNull(hospital_id), IsNotNull(incident_type), EqualTo(hospital_id,H001)" in plan


def test_more_rows_are_shared_by_more_tasks(spark, scratch, monkeypatch):
    monkeypatch.setattr(session, "ROWS_PER_TASK", 100)
    partitions = spark.conf.get("spark.sql.shuffle.partitions")
    numbered = dense_sequence(spark.range(2000).withColumn("month", F.lit(202601)), ["id"], "number")
    assert numbered.where("number != id + 1").count() == 0
    assert numbered.select(F.spark_partition_id()).distinct().count() >= 15
    layout.write_partitioned(numbered, scratch + "/m", "month")
    assert len(glob.glob(scratch + "/m/month=202601/*.parquet")) >= 15
    assert spark.conf.get("spark.sql.shuffle.partitions") == partitions


def test_monthly_files_keep_the_order_of_the_numbering(spark, scratch):
    """The fact is moved once, to number it; its files then hold successive keys, also where incidents or hospitals are repeated."""
    rows = [incident_row(k % 150, 5 + k % 20, k % 24, ("H001", "H002", None)[k % 3], "Fall", 3, 5, 50, 10, "911") for k in range(200)]
    hospitals = sample_hospitals(spark)
    write_parquet(sample_incidents(spark, rows), scratch + "/incidents.parquet")
    write_parquet(hospitals.unionAll(hospitals.where("hospital_id = 'H002'")), scratch + "/hospitals.parquet")
    fact = jobs.write_fact_by_month_job(spark, scratch)
    files = fact.groupBy(F.input_file_name().alias("file")).agg(F.min("response_key").alias("low"), F.max("response_key").alias("high"))
    ranges = sorted((r["low"], r["high"]) for r in files.collect())
    count = 210 + sum(r[2] == "H002" for r in [*rows, *sample_incidents(spark).collect()])
    assert len(ranges) > 1 and ranges[0][0] == 1 and ranges[-1][1] == count
    assert all(after[0] == before[1] + 1 for before, after in zip(ranges, ranges[1:]))

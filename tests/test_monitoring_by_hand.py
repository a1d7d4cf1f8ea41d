from sample import incident_row, sample_hospitals, sample_incidents

from ambulytics.operators.quality import monitor_feed_quality
from ambulytics.plans import capacity, reports
from ambulytics.plans.star import StarModel
from ambulytics.sources.schemas import STAFF


def made(incident, day, hour, hospital, minutes, kind="Fall"):
    return incident_row(incident, day, hour, hospital, kind, 3, 5, minutes, 10, "911")


def test_expected_breaches_follow_the_mix_everywhere(spark):
    # Falls by day are late in 2 of 4 cases, strokes by night never; an unknown hospital counts nowhere.
    rows = [made(1, 5, 9, "H001", 50), made(2, 5, 9, "H001", 50), made(3, 5, 9, "H002", 10), made(4, 5, 9, "H002", 10)]
    rows += [made(5, 5, 1, "H003", 10, "Stroke"), made(6, 5, 1, "H001", 10, "Stroke"), made(7, 5, 9, "H999", 50)]
    for times in (1, 2):
        model = StarModel(spark.createDataFrame(rows * times, sample_incidents(spark).schema), sample_hospitals(spark))
        found = {r["hospital_id"]: tuple(r)[3:] for r in reports.case_mix_breach_ratio(model.totals("incident_type", "shift_key"), model.dim_hospital).collect()}
        assert found == {"H001": (3 * times, 2 * times, 1.0 * times, 2.0), "H002": (2 * times, 0, 1.0 * times, 0.0), "H003": (times, 0, 0.0, None)}


def test_coverage_counts_active_staff_of_the_shift(spark):
    staff = [("S1", "H001", "a", "r", "d", " day ", 1), ("S2", "H001", "b", "r", "d", "DAY", 1), ("S3", "H001", "c", "r", "d", "Day", 0)]
    staff += [("S4", "H001", "d", "r", "d", None, 1), ("S5", None, "e", "r", "d", "Day", 1), ("S6", "H002", "f", "r", "d", "Night", None)]
    rows = [made(1, 5, 8, "H001", 5), made(1, 5, 8, "H001", 5), made(2, 5, 15, "H001", 5), made(3, 5, 16, "H001", 5), made(4, 5, 8, None, 5)]
    valid = StarModel(spark.createDataFrame(rows, sample_incidents(spark).schema), sample_hospitals(spark)).valid
    found = {(r["hospital_id"], r["shift_name"]): tuple(r)[3:] for r in capacity.staff_coverage_by_shift(valid, sample_hospitals(spark), spark.createDataFrame(staff, STAFF)).collect()}
    assert len(found) == 9
    assert {k: v for k, v in found.items() if v != (0, 0, None)} == {("H001", "Day"): (2, 3, 1.5), ("H001", "Evening"): (0, 1, None)}


def test_an_alarm_needs_more_missing_values_than_usual(spark):
    def day(number, missing):
        rows = [made(number * 100 + k, number, 9, None if k < missing else "H001", 5) for k in range(20)]
        return [(*r[:7], "late" if k == 0 else r[7], *r[8:]) for k, r in enumerate(rows)]

    rows = day(1, 2) + day(2, 2) + day(3, 8)
    found = {(r["event_date"].day, r["column_name"]): tuple(r)[2:] for r in monitor_feed_quality(spark.createDataFrame(rows, sample_incidents(spark).schema)).collect()}
    assert len(found) == 3 * 12
    assert found[1, "hospital_id"] == (20, 2, 0, 0, None)
    assert found[2, "hospital_id"] == (20, 2, 20, 2, False)
    # A tenth is usual; three deviations of a day's share reach up to 0.1 + 3 * sqrt(0.09 / 20) = 0.30.
    assert found[3, "hospital_id"] == (20, 8, 40, 4, True)
    assert found[3, "response_end_ts"] == (20, 1, 40, 2, False) and found[3, "metadata_json"] == (20, 0, 40, 0, False)

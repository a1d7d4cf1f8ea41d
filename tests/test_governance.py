from decimal import Decimal

import pytest

from ambulytics.operators import governance
from ambulytics.plans.core import core_hospital
from ambulytics.sources import schemas
from ambulytics.sources.sinks import publish, write_parquet


@pytest.fixture
def hospitals(spark):
    rows = [
        ("H1", "A", "X", "CA", "West", 1, 1),
        ("H2", "B", "Y", "NV", "West", 1, 1),
        ("H3", "C", "Z", None, "West", 1, 1),
        ("H4", "D", "X", " CA", "West", 1, 1),
        ("H5", "E", "X", "ca", "West", 1, 1),
    ]
    return spark.createDataFrame(rows, schemas.HOSPITALS)


@pytest.fixture
def fact(spark):
    rows = [
        (1, 10, "H1", Decimal("249.99")),
        (2, 11, "H1", Decimal("250.00")),
        (3, 12, "H2", Decimal("-250.00")),
        (4, 13, "H9", Decimal("100.00")),
        (5, 14, "H1", None),
    ]
    return spark.createDataFrame(rows, "response_key long, incident_id long, hospital_id string, cost_usd decimal(12,2)")


def test_restrict_hospitals(hospitals):
    assert [r.hospital_id for r in governance.restrict_hospitals(hospitals, "ER_EXECUTIVE").collect()] == ["H1"]
    assert governance.restrict_hospitals(hospitals, "ER_ADMIN").count() == 5
    assert [r.hospital_id for r in governance.restrict_hospitals(hospitals, "ER_EXECUTIVE", "NV").collect()] == ["H2"]
    with pytest.raises(ValueError):
        governance.restrict_hospitals(hospitals, "er_executive")


def test_mask_before_sum(fact, hospitals):
    analyst = {r.hospital_id: (r.incidents, r.total_cost_usd) for r in governance.role_cost_by_hospital(fact, hospitals, "ER_ANALYST").collect()}
    assert analyst == {"H1": (3, Decimal("500.00")), "H2": (1, Decimal("-300.00"))}
    admin = {r.hospital_id: r.total_cost_usd for r in governance.role_cost_by_hospital(fact, hospitals, "ER_ADMIN").collect()}
    assert admin == {"H1": Decimal("499.99"), "H2": Decimal("-250.00")}
    executive = governance.role_cost_by_hospital(fact, hospitals, "ER_EXECUTIVE").collect()
    assert [(r.hospital_id, r.total_cost_usd) for r in executive] == [("H1", Decimal("500.00"))]


def test_effective_grants():
    assert governance.effective_tables("ER_ANALYST") == ["core_fact", "core_hospital"]
    assert governance.effective_tables("ER_EXECUTIVE") == []
    assert governance.effective_tables("ER_ADMIN") == ["core_fact", "core_hospital"]


def test_publish_views_and_labels(spark, fact, hospitals, scratch):
    write_parquet(fact, scratch + "/f")
    write_parquet(core_hospital(hospitals), scratch + "/h")
    f = publish(spark, "gov_core", "core_fact", scratch + "/f")
    h = publish(spark, "gov_core", "core_hospital", scratch + "/h")
    report = {(r.role, r.table_name): (r.cost_masked, r.rows_visible) for r in governance.publish_role_views(spark, {"core_fact": f, "core_hospital": h}, "gov_mart").collect()}
    assert report == {
        ("ER_ADMIN", "core_fact"): (False, 5),
        ("ER_ADMIN", "core_hospital"): (False, 5),
        ("ER_ANALYST", "core_fact"): (True, 5),
        ("ER_ANALYST", "core_hospital"): (False, 5),
    }
    costs = [r.cost_usd for r in spark.table("gov_mart.er_analyst__core_fact").orderBy("response_key").collect()]
    assert costs == [Decimal("200.00"), Decimal("300.00"), Decimal("-300.00"), Decimal("100.00"), None]
    # A grant to the executive publishes its filtered hospital view.
    grants = dict(governance.DEFAULT_GRANTS)
    grants["ER_EXECUTIVE"] = {"tables": ("core_hospital",), "inherits": ()}
    rows = governance.publish_role_views(spark, {"core_hospital": h}, "gov_mart", roles=["ER_EXECUTIVE"], grants=grants).collect()
    assert [(r.table_name, r.rows_visible) for r in rows] == [("core_hospital", 1)]
    assert governance.publish_role_views(spark, {"core_hospital": h}, "gov_mart", ["ER_EXECUTIVE"], grants, state="Coeur d'Alene").first()["rows_visible"] == 0
    labels = governance.classify_tables(spark, {"core_fact": (f, "SENSITIVE"), "core_hospital": (h, "INTERNAL")})
    assert sorted(tuple(r) for r in labels.collect()) == [("core_fact", "SENSITIVE"), ("core_hospital", "INTERNAL")]
    relabel = governance.classify_tables(spark, {"core_fact": (f, "PUBLIC")}).collect()
    assert relabel[0].classification == "PUBLIC"
    with pytest.raises(ValueError):
        governance.classify_tables(spark, {"core_fact": (f, "SECRET")})

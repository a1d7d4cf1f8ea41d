"""Normalized (snowflaked) dimensions: region -> state -> city -> hospital, group -> type.

Each dimension is a distinct set of exact texts numbered 1..N in code-point
order. City names repeat across states, so a city is a (city, state) pair.
The hierarchy joins back to the star hospital dimension without loss.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ambulytics.operators.keys import dense_int_keys


def dim_region(hospitals: DataFrame) -> DataFrame:
    """One row per distinct non-null region text."""
    regions = hospitals.select(F.col("region").alias("region_name")).where(F.col("region_name").isNotNull()).distinct()
    return dense_int_keys(regions, ["region_name"], "region_key").select("region_key", "region_name")


def dim_state(hospitals: DataFrame, regions: DataFrame) -> DataFrame:
    """One row per distinct non-null state text, linked to the region its rows name."""
    states = (
        hospitals.where(F.col("state").isNotNull())
        .groupBy(F.col("state").alias("state_code"))
        .agg(F.min("region").alias("region_name"))
    )
    keyed = dense_int_keys(states, ["state_code"], "state_key")
    return keyed.join(regions, "region_name", "left").select("state_key", "state_code", "region_key")


def dim_city(hospitals: DataFrame, states: DataFrame) -> DataFrame:
    """One row per distinct non-null (city, state) pair, keyed by city name then state code."""
    pairs = (
        hospitals.where(F.col("city").isNotNull() & F.col("state").isNotNull())
        .select(F.col("city").alias("city_name"), F.col("state").alias("state_code"))
        .distinct()
    )
    keyed = dense_int_keys(pairs, ["city_name", "state_code"], "city_key")
    return keyed.join(states.select("state_code", "state_key"), "state_code", "left").select(
        "city_key", "city_name", "state_key"
    )


def dim_hospital_norm(hospitals_dim: DataFrame, cities: DataFrame, states: DataFrame) -> DataFrame:
    """Star hospital rows with city and state replaced by the key of their (city, state) pair."""
    city_pairs = cities.join(states.select("state_key", "state_code"), "state_key").select(
        F.col("city_name").alias("city"), F.col("state_code").alias("state"), "city_key"
    )
    return hospitals_dim.join(city_pairs, ["city", "state"], "left").select(
        "hospital_key", "hospital_id", "hospital_name", "city_key", "beds", "trauma_level"
    )


def dim_incident_group(groups: DataFrame) -> DataFrame:
    """One row per distinct group name of the type-to-group mapping."""
    names = groups.select("incident_group_name").where(F.col("incident_group_name").isNotNull()).distinct()
    return dense_int_keys(names, ["incident_group_name"], "incident_group_key").select(
        "incident_group_key", "incident_group_name"
    )


def dim_incident_type_norm(types_dim: DataFrame, groups: DataFrame, group_dim: DataFrame) -> DataFrame:
    """Star incident types with the key of the group their exact text maps to; null when unmapped."""
    mapping = groups.join(group_dim, "incident_group_name").select("incident_type", "incident_group_key")
    return types_dim.join(mapping, "incident_type", "left").select(
        "incident_type_key", "incident_type", "incident_group_key", "severity_default"
    )


def hierarchy_check(hospital_norm: DataFrame, cities: DataFrame, states: DataFrame, regions: DataFrame) -> DataFrame:
    """Follow city_key, state_key and region_key back to texts: hospital_key, hospital_id, city, state, region."""
    return (
        hospital_norm.select("hospital_key", "hospital_id", "city_key")
        .join(cities, "city_key", "left")
        .join(states, "state_key", "left")
        .join(regions, "region_key", "left")
        .select(
            "hospital_key",
            "hospital_id",
            F.col("city_name").alias("city"),
            F.col("state_code").alias("state"),
            F.col("region_name").alias("region"),
        )
    )


class HierarchyMismatch(RuntimeError):
    """Raised when the normalized hospital hierarchy does not give back the star hospital's location."""


def verify_hierarchy(hierarchy: DataFrame, hospitals_dim: DataFrame) -> DataFrame:
    """Check the followed-back location against the star hospital dimension; return the hierarchy.

    For a hospital with a city and a state, city, state and region must equal
    the star dimension's exactly; otherwise all three must be null. Rows are
    matched on hospital_key, and a missing or extra hospital also counts.
    """
    star = hospitals_dim.select(
        "hospital_key",
        F.col("city").alias("s_city"),
        F.col("state").alias("s_state"),
        F.col("region").alias("s_region"),
    )
    located = F.col("s_city").isNotNull() & F.col("s_state").isNotNull()
    same = (
        F.col("city").eqNullSafe(F.when(located, F.col("s_city")))
        & F.col("state").eqNullSafe(F.when(located, F.col("s_state")))
        & F.col("region").eqNullSafe(F.when(located, F.col("s_region")))
    )
    joined = hierarchy.join(star, "hospital_key", "full_outer")
    bad = joined.where(~F.coalesce(same, F.lit(False)) | F.col("hospital_id").isNull()).limit(1).count()
    if bad:
        raise HierarchyMismatch("the normalized hospital hierarchy does not join back to dim_hospital")
    return hierarchy

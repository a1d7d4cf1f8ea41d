"""Star schema: date, shift, incident type and hospital dimensions and the response fact.

The fact holds one row per valid incidents row (repeats stay) with surrogate
keys, the shift, the response duration in whole minutes and the SLA breach
flag. Keys are dense 1..N in a fixed order, so a rebuild gives the same keys
for the same input however Spark partitions it.

Hospitals and incident types are looked up with plain joins: neither
dimension has a size bound, so Spark (and adaptive execution at run time)
decides whether a side is small enough to broadcast, and splits the rows of a
busy hospital over several tasks. Only the three-row shift dimension is
broadcast unconditionally.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ambulytics.functions.measures import count_true, exact_sum
from ambulytics.functions.timestamps import (
    SHIFTS,
    calendar_columns,
    date_key,
    is_breach,
    response_minutes,
    shift_key,
)
from ambulytics.operators.keys import dense_int_keys, dense_sequence
from ambulytics.operators.quality import parse_incident_fields, with_broken_rules
from ambulytics.session import fresh_location, shared_root
from ambulytics.sources.schemas import DETAIL_COLUMNS, FACT_COLUMNS
from ambulytics.sources.sinks import write_parquet

SLA_MINUTES = 40

# Order that numbers fact rows: parsed incident time, incident id, then the
# other raw columns in feed order (nulls first).
FACT_ORDER = [
    "event_ts",
    "incident_id",
    "hospital_id",
    "incident_type",
    "severity",
    "patient_count",
    "response_start_ts",
    "response_end_ts",
    "triage_minutes",
    "ambulance_eta_minutes",
    "city",
    "state",
    "cost_usd",
    "metadata_json",
]

HOSPITAL_COLUMNS = ["hospital_id", "hospital_name", "city", "state", "region", "beds", "trauma_level"]


def prepare_incidents(incidents: DataFrame, sla_minutes: int = SLA_MINUTES) -> DataFrame:
    """Every raw incidents row tagged with the load rules it breaks and its derived columns.

    One pass parses the three times and the metadata once; ``broken_rules``
    is empty for a valid row. Jobs that read the result several times
    checkpoint it so the parsing is not repeated.
    """
    tagged = with_broken_rules(parse_incident_fields(incidents))
    duration = response_minutes("response_start_parsed", "response_end_parsed")
    return tagged.select(
        *incidents.columns,
        "broken_rules",
        "event_ts",
        duration.alias("response_duration_minutes"),
        is_breach(duration, sla_minutes).alias("is_breach_sla"),
        F.to_json("metadata_value").alias("metadata_norm"),
    )


def valid_rows(prepared: DataFrame) -> DataFrame:
    """Prepared rows that break no load rule.

    The rows are filtered as elements of an array: a plain filter would be moved
    below the parsing, which Spark would then do once for the filter and again for the rows.
    """
    row = F.struct(*[F.col(c) for c in prepared.columns])
    valid = F.filter(F.array(row), lambda r: F.size(r["broken_rules"]) == 0)
    return prepared.select(F.inline(valid)).drop("broken_rules")


def dim_date(valid: DataFrame) -> DataFrame:
    """One row per calendar date with a valid incident; gaps stay gaps."""
    days = valid.select(F.col("event_ts").cast("date").alias("d")).distinct()
    return days.select(*calendar_columns("d"))


def dim_shift(spark: SparkSession) -> DataFrame:
    """The three fixed shifts of the day."""
    schema = T.StructType(
        [
            T.StructField("shift_key", T.IntegerType(), False),
            T.StructField("shift_name", T.StringType(), False),
            T.StructField("shift_start_hour", T.IntegerType(), False),
            T.StructField("shift_end_hour", T.IntegerType(), False),
        ]
    )
    return spark.createDataFrame(SHIFTS, schema)


def dim_incident_type(valid: DataFrame) -> DataFrame:
    """One row per exact type text, keyed 1..N in code-point order, with the truncated median severity."""
    types = valid.groupBy("incident_type").agg(
        F.median("severity").cast("int").alias("severity_default")
    )
    keyed = dense_int_keys(types, ["incident_type"], "incident_type_key")
    return keyed.select("incident_type_key", "incident_type", "severity_default")


def dim_hospital(hospitals: DataFrame) -> DataFrame:
    """Every hospitals row, copied unchanged, keyed 1..N in code-point order of hospital_id."""
    keyed = dense_int_keys(hospitals.select(*HOSPITAL_COLUMNS), ["hospital_id"], "hospital_key")
    return keyed.select("hospital_key", *HOSPITAL_COLUMNS)


def fact_rows(
    valid: DataFrame,
    hospitals_dim: DataFrame,
    types_dim: DataFrame,
) -> DataFrame:
    """Fact rows before numbering: every fact column but response_key, plus the raw ordering columns.

    Reports that never show response_key use these rows directly, so they do
    not pay for numbering. Adaptive execution splits the rows of a hospital
    or type that holds a large share of them over several tasks.
    """
    keyed = valid.withColumn("date_key", date_key("event_ts")).withColumn("shift_key", shift_key("event_ts"))
    return keyed.join(hospitals_dim.select("hospital_id", "hospital_key"), "hospital_id", "left").join(
        types_dim.select("incident_type", "incident_type_key"), "incident_type", "left"
    )


def number_fact(rows: DataFrame) -> DataFrame:
    """The star fact: rows of :func:`fact_rows` numbered 1..N and projected to the fact's columns."""
    keyed = dense_sequence(rows, FACT_ORDER, "response_key")
    return keyed.select(
        *[
            F.col("metadata_norm").alias("metadata_json") if c == "metadata_json" else F.col(c)
            for c in FACT_COLUMNS
        ]
    )


def star_rows(fact: DataFrame, dates: DataFrame, hospitals_dim: DataFrame, types_dim: DataFrame) -> DataFrame:
    """Numbered fact rows inner-joined to their date, hospital and type, as stored.

    Unknown hospitals (null key) drop out. The hospital's own city is used;
    the incident's reported city is not.
    """
    f = fact.select(
        "date_key",
        "hospital_key",
        "incident_type_key",
        "shift_key",
        "severity",
        "patient_count",
        "triage_minutes",
        "response_duration_minutes",
        "cost_usd",
        "is_breach_sla",
    )
    return (
        f.join(dates.select("date_key", "full_date"), "date_key")
        .join(hospitals_dim.select("hospital_key", "hospital_id", "hospital_name", "city"), "hospital_key")
        .join(types_dim.select("incident_type_key", "incident_type"), "incident_type_key")
    )


def star_rows_by_natural_key(valid: DataFrame, hospitals: DataFrame) -> DataFrame:
    """The same star rows, computed from valid incidents without surrogate keys.

    Each dimension key stands for exactly one date, hospital row or type
    text, so joining on the natural values gives the rows of
    :func:`star_rows` without numbering anything: one join instead of three.
    """
    hosp = hospitals.select("hospital_id", "hospital_name", F.col("city").alias("hospital_city"))
    return valid.join(hosp, "hospital_id").select(
        F.col("event_ts").cast("date").alias("full_date"),
        "hospital_id",
        "hospital_name",
        F.col("hospital_city").alias("city"),
        "incident_type",
        shift_key("event_ts").alias("shift_key"),
        "severity",
        "patient_count",
        "triage_minutes",
        "response_duration_minutes",
        "cost_usd",
        "is_breach_sla",
    )


def totals_by_hospital(valid: DataFrame, hospitals: DataFrame, *keys: str) -> DataFrame:
    """Totals of the star rows per hospital and keys (full_date, incident_type, shift_key), with the hospital's name.

    Incidents are summed per hospital id before the names are joined, so the join sees one row
    per group and not every incident. Sums and counts, unlike means, can be summed again by
    name, which merges namesakes exactly. Unknown hospitals drop out.
    """
    derived = {"full_date": F.col("event_ts").cast("date"), "shift_key": shift_key("event_ts")}
    groups = [derived.get(k, F.col(k)).alias(k) for k in keys]
    totals = valid.groupBy("hospital_id", *groups).agg(
        F.count(F.lit(1)).alias("incidents"),
        count_true("is_breach_sla").alias("breaches"),
        F.sum("triage_minutes").alias("triage_sum"),
        F.count("triage_minutes").alias("triage_count"),
        F.sum("response_duration_minutes").alias("response_sum"),
        F.count("response_duration_minutes").alias("response_count"),
        exact_sum("cost_usd").alias("cost"),
    )
    return totals.join(hospitals.select("hospital_id", "hospital_name"), "hospital_id")


def incident_detail(star: DataFrame) -> DataFrame:
    """The dashboard's denormalized rows, in their published column order."""
    return star.select(*DETAIL_COLUMNS)


def stored_copy(dimension: DataFrame) -> DataFrame:
    """The same rows, read back from files, whose size Spark knows.

    Spark takes a dimension gathered from the incidents for about as large as they are, and would deal out every incident to
    look up a few keys in it.
    """
    path = fresh_location(dimension.sparkSession, "dimension")
    write_parquet(dimension, path)
    return dimension.sparkSession.read.schema(dimension.schema).parquet(path)


class StarModel:
    """The star tables of one load, defined lazily from the raw feeds.

    With ``checkpoint=True`` the prepared incidents are checkpointed once (to
    the cluster's checkpoint folder) and every table reads that copy.
    """

    def __init__(
        self,
        incidents: DataFrame,
        hospitals: DataFrame,
        sla_minutes: int = SLA_MINUTES,
        checkpoint: bool = False,
    ) -> None:
        self.incidents = incidents
        self.hospitals = hospitals
        self.sla_minutes = sla_minutes
        self._checkpoint = checkpoint

    @cached_property
    def prepared(self) -> DataFrame:
        prepared = prepare_incidents(self.incidents, self.sla_minutes)
        if self._checkpoint:
            shared_root(prepared.sparkSession)
            prepared = prepared.checkpoint(eager=True)
        return prepared

    @cached_property
    def valid(self) -> DataFrame:
        return valid_rows(self.prepared)

    @cached_property
    def dim_date(self) -> DataFrame:
        return dim_date(self.valid)

    @cached_property
    def dim_incident_type(self) -> DataFrame:
        return dim_incident_type(self.valid)

    @cached_property
    def dim_hospital(self) -> DataFrame:
        return dim_hospital(self.hospitals)

    @cached_property
    def dim_shift(self) -> DataFrame:
        return dim_shift(self.incidents.sparkSession)

    @cached_property
    def fact_rows(self) -> DataFrame:
        return fact_rows(self.valid, stored_copy(self.dim_hospital), stored_copy(self.dim_incident_type))

    def fact(self) -> DataFrame:
        """The numbered fact, as published."""
        return number_fact(self.fact_rows)

    def star(self) -> DataFrame:
        """Star rows for reports (no surrogate keys needed)."""
        return star_rows_by_natural_key(self.valid, self.hospitals)

    def totals(self, *keys: str) -> DataFrame:
        """Star totals per hospital and keys, for reports that need no single incident."""
        return totals_by_hospital(self.valid, self.hospitals, *keys)

    def detail(self) -> DataFrame:
        return incident_detail(self.star())

"""Loading the star into tables with declared types and rules.

Spark tables don't check keys, references or NOT NULL on insert, so the load does: each row goes to its
table or, with the rules it breaks, to that table's table of rejected rows. An incident whose hospital or type was rejected, or is
unknown, is rejected too. Rows keep their surrogate keys, so rejected ones leave gaps.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ambulytics.operators.quality import ColumnRule
from ambulytics.plans.star import StarModel
from ambulytics.plans.warehouse import replace_rows

TEXT_RULES = [
    ColumnRule("dim_hospital", "hospital_id", "max_length", 10),
    ColumnRule("dim_hospital", "hospital_name", "max_length", 150),
    ColumnRule("dim_hospital", "city", "max_length", 100),
    ColumnRule("dim_hospital", "state", "max_length", 50),
    ColumnRule("dim_hospital", "region", "max_length", 50),
    ColumnRule("dim_incident_type", "incident_type", "max_length", 100),
]


def _tagged(rows: DataFrame, breaks: dict[str, Column]) -> DataFrame:
    """Add ``broken_rules``, the names of the rules a row breaks."""
    return rows.withColumn("broken_rules", F.array_compact(F.array(*[F.when(c, F.lit(name)) for name, c in breaks.items()]).cast("array<string>")))


def checked_dimension(name: str, rows: DataFrame, rules: Sequence[ColumnRule] = TEXT_RULES) -> DataFrame:
    """Rows of a dimension with the length rules they break."""
    return _tagged(rows, {f"{r.column_name} longer than {r.max_length}": r.breaks() for r in rules if r.table_name == name})


def checked_fact(fact: DataFrame, rejected: dict[str, DataFrame]) -> DataFrame:
    """Rows of the fact with the references they break; ``rejected`` are the dimensions' rejected rows, by their key in the fact.

    Keys come from the dimensions themselves, so a reference can only fail by being null or by pointing at a rejected row. There
    are few of those. Read from their tables, they have a size that Spark knows, so it need not move the fact to join them.
    """
    breaks = {}
    for key, rows in rejected.items():
        fact = fact.join(rows.select(key, F.lit(True).alias(f"{key}_rejected")), key, "left")
        breaks[f"{key} missing"] = F.col(key).isNull()
        breaks[f"{key} of a rejected row"] = F.col(f"{key}_rejected")
    return _tagged(fact, breaks).drop(*[f"{key}_rejected" for key in rejected])


def load_declared_star(spark: SparkSession, model: StarModel, database: str) -> DataFrame:
    """Replace the rows of the declared star tables in ``database`` and of their rejected_ tables; return counts per table."""
    dimensions = {
        "dim_date": checked_dimension("dim_date", model.dim_date),
        "dim_shift": checked_dimension("dim_shift", model.dim_shift),
        "dim_hospital": checked_dimension("dim_hospital", model.dim_hospital),
        "dim_incident_type": checked_dimension("dim_incident_type", model.dim_incident_type),
    }
    keys = {"date_key": "dim_date", "shift_key": "dim_shift", "hospital_key": "dim_hospital", "incident_type_key": "dim_incident_type"}
    offered = {
        "dim_date": model.dim_date, "dim_shift": model.dim_shift, "dim_hospital": model.hospitals,
        "dim_incident_type": model.valid.select("incident_type").distinct(), "fact_emergency_response": model.valid,
    }
    counts = []

    def load(name: str, rows: DataFrame) -> None:
        loaded, rejected = f"{database}.{name}", f"{database}.rejected_{name}"
        replace_rows(spark, loaded, rows.where(F.size("broken_rules") == 0))
        replace_rows(spark, rejected, rows.where(F.size("broken_rules") > 0))
        counts.append((name, offered[name].count(), spark.table(loaded).count(), spark.table(rejected).count()))

    for name, rows in dimensions.items():
        load(name, rows)
    load("fact_emergency_response", checked_fact(model.fact(), {key: spark.table(f"{database}.rejected_{name}") for key, name in keys.items()}))
    return spark.createDataFrame(counts, "table_name string, offered_rows bigint, loaded_rows bigint, rejected_rows bigint")

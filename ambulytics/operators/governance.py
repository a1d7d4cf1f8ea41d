"""Role-specific data: cost masking, a hospital row filter, per-role views and table labels.

These shape what each role's views return; they are not a security
boundary, since anyone who can read the underlying files can bypass them.
Roles are compared exactly: the admin role's inherited grants do not change
how its own data is masked or filtered.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ambulytics.sources.sinks import ensure_database, sql_text

ADMIN = "ER_ADMIN"
ANALYST = "ER_ANALYST"
EXECUTIVE = "ER_EXECUTIVE"
ROLES = (ADMIN, ANALYST, EXECUTIVE)

# Read grants: tables granted directly, and roles whose grants are inherited.
DEFAULT_GRANTS: dict[str, dict[str, tuple[str, ...]]] = {
    ANALYST: {"tables": ("core_fact", "core_hospital"), "inherits": ()},
    EXECUTIVE: {"tables": (), "inherits": ()},
    ADMIN: {"tables": (), "inherits": (ANALYST, EXECUTIVE)},
}

CLASSIFICATIONS = ("PUBLIC", "INTERNAL", "SENSITIVE")
MASKED_COST_TYPE = "decimal(13,2)"


def check_role(role: str) -> str:
    if role not in ROLES:
        raise ValueError(f"unknown role {role!r}; expected one of {', '.join(ROLES)}")
    return role


def masked_cost(cost, role: str) -> Column:
    """Exact cost for the admin; otherwise the nearest hundred, halves away from zero.

    The result is widened to 13 digits so the largest costs round up without overflow.
    """
    cost = (F.col(cost) if isinstance(cost, str) else cost).cast(MASKED_COST_TYPE)
    if check_role(role) == ADMIN:
        return cost
    return F.round(cost, -2).cast(MASKED_COST_TYPE)


def mask_cost(core_fact: DataFrame, role: str) -> DataFrame:
    """response_key, incident_id and the role's view of cost_usd."""
    return core_fact.select("response_key", "incident_id", masked_cost("cost_usd", role).alias("cost_usd"))


def restrict_hospitals(core_hospital: DataFrame, role: str, state: str = "CA") -> DataFrame:
    """The executive sees hospitals whose state equals ``state`` exactly; every other role sees all."""
    if check_role(role) == EXECUTIVE:
        return core_hospital.where(F.col("state") == F.lit(state))
    return core_hospital


def role_cost_by_hospital(core_fact: DataFrame, core_hospital: DataFrame, role: str, state: str = "CA") -> DataFrame:
    """Incidents and the sum of the role's masked costs per hospital the role can see.

    Costs are masked row by row and summed per hospital id before the join,
    so the join sees one row per hospital however skewed the fact is.
    """
    per_hospital = (
        core_fact.where(F.col("hospital_id").isNotNull())
        .groupBy("hospital_id")
        .agg(
            F.count(F.lit(1)).alias("incidents"),
            F.sum(masked_cost("cost_usd", role)).alias("total_cost_usd"),
        )
    )
    visible = restrict_hospitals(core_hospital, role, state).select("hospital_id").distinct()
    return per_hospital.join(visible, "hospital_id").select(
        "hospital_id", "incidents", F.col("total_cost_usd").cast("decimal(23,2)").alias("total_cost_usd")
    )


def effective_tables(role: str, grants: Mapping[str, Mapping[str, Sequence[str]]] = DEFAULT_GRANTS) -> list[str]:
    """Tables a role may read, following inherited roles."""
    check_role(role)
    seen, tables, todo = set(), [], [role]
    while todo:
        r = todo.pop(0)
        if r in seen:
            continue
        seen.add(r)
        spec = grants.get(r, {})
        tables += [t for t in spec.get("tables", ()) if t not in tables]
        todo += list(spec.get("inherits", ()))
    return tables


def view_name(role: str, table: str) -> str:
    return f"{role.lower()}__{table}"


def _view_sql(spark: SparkSession, source: str, table: str, role: str, state: str) -> tuple[str, bool]:
    cols = spark.table(source).columns
    masked = table == "core_fact" and role != ADMIN
    if table == "core_fact":
        cost = (
            f"CAST(ROUND(CAST(cost_usd AS {MASKED_COST_TYPE}), -2) AS {MASKED_COST_TYPE}) AS cost_usd"
            if masked
            else f"CAST(cost_usd AS {MASKED_COST_TYPE}) AS cost_usd"
        )
        select = ", ".join(cost if c == "cost_usd" else f"`{c}`" for c in cols)
        return f"SELECT {select} FROM {source}", masked
    where = f" WHERE state = {sql_text(state)}" if role == EXECUTIVE else ""
    return f"SELECT * FROM {source}{where}", False


def publish_role_views(
    spark: SparkSession,
    tables: Mapping[str, str],
    database: str,
    roles: Sequence[str] = ROLES,
    grants: Mapping[str, Mapping[str, Sequence[str]]] = DEFAULT_GRANTS,
    state: str = "CA",
) -> DataFrame:
    """Create or replace one view per role and granted table; report role, table_name, cost_masked, rows_visible.

    ``tables`` maps a grantable name (core_fact, core_hospital) to the
    catalog table it reads; only names listed there and granted to a role
    are published, so a snapshot or other copy is never exposed by accident.
    """
    ensure_database(spark, database)
    reports = []
    for role in roles:
        for table in effective_tables(role, grants):
            if table not in tables:
                continue
            sql, masked = _view_sql(spark, tables[table], table, role, state)
            view = f"`{database}`.`{view_name(role, table)}`"
            spark.sql(f"CREATE OR REPLACE VIEW {view} AS {sql}")
            reports.append(
                spark.table(view).agg(F.count(F.lit(1)).alias("rows_visible")).select(
                    F.lit(role).alias("role"),
                    F.lit(table).alias("table_name"),
                    F.lit(masked).alias("cost_masked"),
                    "rows_visible",
                )
            )
    if not reports:
        return spark.createDataFrame([], "role string, table_name string, cost_masked boolean, rows_visible bigint")
    return reduce(DataFrame.unionByName, reports)


def classify_tables(spark: SparkSession, labels: Mapping[str, str], key: str = "classification") -> DataFrame:
    """Store a classification label as a property of each table and read the labels back.

    ``labels`` maps a display name to (catalog table, label) pairs given as
    ``{"core_fact": ("core.core_fact", "SENSITIVE")}``.
    """
    out = []
    for name, (table, label) in labels.items():
        if label not in CLASSIFICATIONS:
            raise ValueError(f"unknown classification {label!r}; expected one of {', '.join(CLASSIFICATIONS)}")
        spark.sql(f"ALTER TABLE {table} SET TBLPROPERTIES ('{key}' = '{label}')")
        props = spark.sql(f"SHOW TBLPROPERTIES {table} ('{key}')")
        out.append(props.select(F.lit(name).alias("table_name"), F.col("value").alias("classification")))
    return reduce(DataFrame.unionByName, out)

"""The 32 declared data checks, as Spark jobs that return violations.

Declarations: 11 ``unique``, 15 ``not_null`` and 6 ``accepted_values`` checks
on the staging, intermediate and mart relations. A check passes when it finds
no violation. ``unique`` ignores nulls; ``accepted_values`` is exact and
case-sensitive and lets nulls pass. Not-null checks of one relation share one
aggregate; each unique and accepted-values check is one grouped aggregate.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deskpulse.operators.marts import MODEL_CTES_SQL


UNIQUE = "unique"
NOT_NULL = "not_null"
ACCEPTED_VALUES = "accepted_values"


@dataclass(frozen=True)
class Check:
    model: str
    column: str
    kind: str
    accepted: tuple[str, ...] = ()


# Accepted values of the enumerated columns.
TICKET_STATUSES = ("open", "pending", "resolved", "closed")
TICKET_PRIORITIES = ("low", "medium", "high", "urgent")
KYC_STATUSES = ("approved", "pending", "expired", "rejected")
PARTNER_TYPES = ("wealth_manager", "fund_manager", "family_office")
CLOSE_STATUSES = ("upcoming", "completed", "cancelled")

# The declared checks, per relation, in declaration order.
DECLARED_CHECKS: tuple[Check, ...] = (
    Check("stg_tickets", "ticket_id", UNIQUE),
    Check("stg_tickets", "ticket_id", NOT_NULL),
    Check("stg_tickets", "requester_email", NOT_NULL),
    Check("stg_tickets", "status", ACCEPTED_VALUES, TICKET_STATUSES),
    Check("stg_tickets", "priority", ACCEPTED_VALUES, TICKET_PRIORITIES),
    Check("stg_investors", "investor_id", UNIQUE),
    Check("stg_investors", "investor_id", NOT_NULL),
    Check("stg_investors", "email", UNIQUE),
    Check("stg_investors", "email", NOT_NULL),
    Check("stg_investors", "entity_id", NOT_NULL),
    Check("stg_relationship_managers", "rm_id", UNIQUE),
    Check("stg_relationship_managers", "rm_id", NOT_NULL),
    Check("stg_relationship_managers", "email", UNIQUE),
    Check("stg_relationship_managers", "email", NOT_NULL),
    Check("stg_entities", "entity_id", UNIQUE),
    Check("stg_entities", "entity_id", NOT_NULL),
    Check("stg_entities", "kyc_status", ACCEPTED_VALUES, KYC_STATUSES),
    Check("stg_partners", "partner_id", UNIQUE),
    Check("stg_partners", "partner_id", NOT_NULL),
    Check("stg_partners", "partner_type", ACCEPTED_VALUES, PARTNER_TYPES),
    Check("stg_fund_closes", "close_id", UNIQUE),
    Check("stg_fund_closes", "close_id", NOT_NULL),
    Check("stg_fund_closes", "close_status", ACCEPTED_VALUES, CLOSE_STATUSES),
    Check("investors_enriched", "investor_id", UNIQUE),
    Check("investors_enriched", "investor_id", NOT_NULL),
    Check("investors_enriched", "entity_id", NOT_NULL),
    Check("investors_enriched", "partner_id", NOT_NULL),
    Check("investors_enriched", "kyc_status", ACCEPTED_VALUES, KYC_STATUSES),
    Check("investor_support_activity", "investor_id", UNIQUE),
    Check("investor_support_activity", "investor_id", NOT_NULL),
    Check("fund_close_pressure", "close_id", UNIQUE),
    Check("fund_close_pressure", "close_id", NOT_NULL),
)

Relations = Callable[[str], DataFrame]


def checks_for(model: str, kind: str | None = None) -> list[Check]:
    return [c for c in DECLARED_CHECKS if c.model == model and (kind is None or c.kind == kind)]


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, frames)


_CHECK = "check_no"
_VALUE = "value"
_NULL_MARK = "null"


def check_counts(df: DataFrame, model: str) -> DataFrame:
    """All declared checks of one relation from one scan and one aggregate.

    Each row emits one ``(check, value)`` pair per check: the column's value as
    text for unique and accepted-values checks, a marker for a null in a
    not-null check, nothing otherwise. Counting the pairs (combined map-side)
    gives value frequencies, violations and null counts together.
    Returns (model, column_name, check_type, value, occurrences).
    """
    checks = checks_for(model)
    pairs = []
    for i, c in enumerate(checks):
        col = F.col(c.column)
        value = F.when(col.isNull(), F.lit(_NULL_MARK)) if c.kind == NOT_NULL else col.cast("string")
        pairs.append(F.struct(F.lit(i).alias(_CHECK), value.alias(_VALUE)))
    counted = (
        df.select(F.explode(F.array(*pairs)).alias("p"))
        .where(F.col(f"p.{_VALUE}").isNotNull())
        .groupBy(F.col(f"p.{_CHECK}").alias(_CHECK), F.col(f"p.{_VALUE}").alias(_VALUE))
        .agg(F.count(F.lit(1)).alias("occurrences"))
    )
    meta = F.create_map(
        *[x for i, c in enumerate(checks) for x in (F.lit(i), F.struct(F.lit(c.column).alias("column_name"), F.lit(c.kind).alias("check_type")))]
    )[F.col(_CHECK)]
    violating = F.lit(False)
    for i, c in enumerate(checks):
        if c.kind == UNIQUE:
            bad = F.col("occurrences") >= 2
        elif c.kind == ACCEPTED_VALUES:
            bad = ~F.col(_VALUE).isin(*c.accepted)
        else:
            bad = F.lit(True)
        violating = F.when(F.col(_CHECK) == i, bad).otherwise(violating)
    return counted.where(violating).select(
        F.lit(model).alias("model"),
        meta["column_name"].alias("column_name"),
        meta["check_type"].alias("check_type"),
        _VALUE,
        "occurrences",
    )


def _models_in_order() -> list[str]:
    seen: list[str] = []
    for c in DECLARED_CHECKS:
        if c.model not in seen:
            seen.append(c.model)
    return seen


def all_violations(relations: Relations, models: list[str] | None = None) -> DataFrame:
    """Violations of every declared check of the given models (all models by default)."""
    checked = [m for m in (models or _models_in_order()) if checks_for(m)]
    if not checked:
        raise ValueError(f"no declared checks for {models}")
    return _union([check_counts(relations(m), m) for m in checked])


def check_unique(relations: Relations, models: list[str] | None = None) -> DataFrame:
    """Non-null values occurring on two or more rows, per declared unique column."""
    return (
        all_violations(relations, [m for m in (models or _models_in_order()) if checks_for(m, UNIQUE)])
        .where(F.col("check_type") == UNIQUE)
        .select("model", "column_name", "value", "occurrences")
    )


def check_not_null(relations: Relations, models: list[str] | None = None) -> DataFrame:
    """Null rows per declared not-null column that holds any."""
    return (
        all_violations(relations, [m for m in (models or _models_in_order()) if checks_for(m, NOT_NULL)])
        .where(F.col("check_type") == NOT_NULL)
        .select("model", "column_name", F.col("occurrences").alias("null_rows"))
    )


def check_accepted_values(relations: Relations, models: list[str] | None = None) -> DataFrame:
    """Non-null values outside the accepted set, per declared enumerated column."""
    return (
        all_violations(relations, [m for m in (models or _models_in_order()) if checks_for(m, ACCEPTED_VALUES)])
        .where(F.col("check_type") == ACCEPTED_VALUES)
        .select("model", "column_name", "value", "occurrences")
    )


def quality_report(relations: Relations, models: list[str] | None = None) -> DataFrame:
    """One row per declared check, passing ones included: failures and passed.

    Failures are distinct duplicated values (unique), null rows (not_null) or
    distinct values outside the set (accepted_values).
    """
    models = models or _models_in_order()
    failures = (
        all_violations(relations, models)
        .groupBy("model", "column_name", "check_type")
        .agg(
            F.sum(F.when(F.col("check_type") == NOT_NULL, F.col("occurrences")).otherwise(F.lit(1)))
            .cast("bigint")
            .alias("failures")
        )
    )
    spark = relations(models[0]).sparkSession
    declared = spark.createDataFrame(
        [(c.model, c.column, c.kind, n) for n, c in enumerate(DECLARED_CHECKS) if c.model in models],
        "model string, column_name string, check_type string, ord int",
    )
    return (
        declared.join(failures, ["model", "column_name", "check_type"], "left")
        .orderBy("ord")
        .select(
            "model",
            "column_name",
            "check_type",
            F.coalesce("failures", F.lit(0)).cast("bigint").alias("failures"),
        )
        .withColumn("passed", F.col("failures") == 0)
    )




# --- reference SQL (DuckDB), generated from the declarations ------------------------

# CTE holding each checked relation in the model SQL.
_SQL_RELATION = {"stg_tickets": "stg_tickets_h"}


def _sql_rel(model: str) -> str:
    return _SQL_RELATION.get(model, model)


def _sql_unique(c: Check) -> str:
    return (
        f"SELECT '{c.model}' AS model, '{c.column}' AS column_name, CAST({c.column} AS VARCHAR) AS value, "
        f"count(*) AS occurrences FROM {_sql_rel(c.model)} WHERE {c.column} IS NOT NULL "
        f"GROUP BY {c.column} HAVING count(*) >= 2"
    )


def _sql_accepted(c: Check) -> str:
    values = ", ".join(f"'{v}'" for v in c.accepted)
    return (
        f"SELECT '{c.model}' AS model, '{c.column}' AS column_name, CAST({c.column} AS VARCHAR) AS value, "
        f"count(*) AS occurrences FROM {_sql_rel(c.model)} WHERE {c.column} IS NOT NULL "
        f"AND {c.column} NOT IN ({values}) GROUP BY {c.column}"
    )


def _sql_nulls(c: Check) -> str:
    return (
        f"SELECT '{c.model}' AS model, '{c.column}' AS column_name, "
        f"count(*) FILTER (WHERE {c.column} IS NULL) AS null_rows FROM {_sql_rel(c.model)}"
    )


def _sql_failures(c: Check) -> str:
    if c.kind == UNIQUE:
        inner = f"(SELECT count(*) FROM ({_sql_unique(c)}))"
    elif c.kind == ACCEPTED_VALUES:
        inner = f"(SELECT count(*) FROM ({_sql_accepted(c)}))"
    else:
        inner = f"(SELECT count(*) FILTER (WHERE {c.column} IS NULL) FROM {_sql_rel(c.model)})"
    return (
        f"SELECT '{c.model}' AS model, '{c.column}' AS column_name, '{c.kind}' AS check_type, "
        f"{inner} AS failures, {inner} = 0 AS passed"
    )


def _with_models(body: str) -> str:
    return f"WITH {MODEL_CTES_SQL} {body}"


CHECK_UNIQUE_SQL = _with_models("\nUNION ALL\n".join(_sql_unique(c) for c in DECLARED_CHECKS if c.kind == UNIQUE))
CHECK_NOT_NULL_SQL = _with_models(
    "SELECT * FROM (" + "\nUNION ALL\n".join(_sql_nulls(c) for c in DECLARED_CHECKS if c.kind == NOT_NULL) + ") WHERE null_rows > 0"
)
CHECK_ACCEPTED_VALUES_SQL = _with_models(
    "\nUNION ALL\n".join(_sql_accepted(c) for c in DECLARED_CHECKS if c.kind == ACCEPTED_VALUES)
)
QUALITY_REPORT_SQL = _with_models("\nUNION ALL\n".join(_sql_failures(c) for c in DECLARED_CHECKS))

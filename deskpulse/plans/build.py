"""Building and publishing the ten models.

``warehouse_build`` runs the models in dependency order. After each model its
own declared checks run; a model whose upstream failed a check, or was
skipped, is skipped and publishes nothing. Staging and intermediate models are
published as session views, which read the stored tables whenever they are
queried; the two marts are written as tables through ``Warehouse``, which
swaps a table to a new version only after the write has committed, so an
interrupted build never exposes a partial table.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from deskpulse.models import SupportModels
from deskpulse.operators.marts import MODEL_CTES_SQL
from deskpulse.operators.quality import checks_for, quality_report
from deskpulse.plans.views import VIEW_NAMES, create_view
from deskpulse.session import written_once
from deskpulse.sources.schemas import RAW_TABLE_NAMES
from deskpulse.sources.warehouse import ANALYTICS_NAMESPACE, Warehouse

# Published names of the two mart tables.
MART_TABLES = {
    "investor_support_activity": "mart_investor_support_activity",
    "fund_close_pressure": "mart_fund_close_pressure",
}

# Direct upstream models of each model.
MODEL_DEPENDENCIES: dict[str, tuple[str, ...]] = {
    "stg_tickets": (),
    "stg_investors": (),
    "stg_relationship_managers": (),
    "stg_entities": (),
    "stg_partners": (),
    "stg_fund_closes": (),
    "investors_enriched": ("stg_investors", "stg_entities", "stg_partners", "stg_relationship_managers"),
    "tickets_resolved": ("stg_tickets", "stg_investors", "stg_relationship_managers"),
    "investor_support_activity": ("investors_enriched", "tickets_resolved"),
    "fund_close_pressure": ("stg_fund_closes", "tickets_resolved"),
}
BUILD_ORDER = tuple(MODEL_DEPENDENCIES)

BUILD_REPORT_SCHEMA = T.StructType(
    [
        T.StructField("model", T.StringType()),
        T.StructField("status", T.StringType()),
        T.StructField("rows", T.LongType()),
        T.StructField("failed_checks", T.LongType()),
    ]
)

# Columns of resolved tickets that neither checks nor marts read.
UNUSED_TEXT = ("requester_name", "subject", "tags")

BUILT = "built"
SKIPPED = "skipped"


class BuildStopped(RuntimeError):
    """Raised when a build is told to stop part way (used to exercise restarts)."""


def published_name(model: str) -> str:
    return VIEW_NAMES.get(model) or MART_TABLES[model]


def _count_rows(frames: dict[str, DataFrame], key: str) -> DataFrame:
    parts = [
        df.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias(key), "rows") for name, df in frames.items()
    ]
    return reduce(DataFrame.unionByName, parts)


def _register(models: SupportModels, model: str) -> None:
    """Publish a view model: over stored tables as SQL that reads them anew, over given DataFrames as it is."""
    raw = models.raw
    if set(raw.paths) == set(RAW_TABLE_NAMES):
        create_view(raw.tickets.sparkSession, model, raw.paths)
    else:
        models.relation(model).createOrReplaceTempView(VIEW_NAMES[model])


def publish_views(models: SupportModels) -> DataFrame:
    """Register the eight staging and intermediate models as session views; report their sizes."""
    spark = models.raw.tickets.sparkSession
    for model in VIEW_NAMES:
        _register(models, model)
    return _count_rows({view: spark.table(view) for view in VIEW_NAMES.values()}, "view_name")


def publish_marts(models: SupportModels, warehouse: Warehouse, namespace: str = ANALYTICS_NAMESPACE) -> DataFrame:
    """Write both marts as tables, replacing earlier content; report their sizes.

    Neither table changes before both are written, so a publish that stops while
    writing leaves both as they were, and can simply be run again.
    """
    warehouse.ensure_namespace(namespace)
    models.roll_up_tickets()
    versions = {table: warehouse.write_version(models.relation(model), namespace, table) for model, table in MART_TABLES.items()}
    for table, version in versions.items():
        warehouse.publish_version(namespace, table, version)
    return _count_rows({table: warehouse.table(namespace, table) for table in versions}, "table_name")


def write_mart(
    models: SupportModels, model: str, warehouse: Warehouse, namespace: str = ANALYTICS_NAMESPACE
) -> DataFrame:
    """Build one mart and replace its table; returns the published table."""
    return warehouse.replace_table(models.relation(model), namespace, MART_TABLES[model])


def warehouse_build(
    models: SupportModels,
    warehouse: Warehouse,
    namespace: str = ANALYTICS_NAMESPACE,
    stop_at: str | None = None,
) -> DataFrame:
    """Build, check and publish all ten models; one report row per model.

    ``stop_at`` names a model at which the build stops (for marts, after the
    data is written but before the table is switched to it), as a crash would.
    """
    spark: SparkSession = models.raw.tickets.sparkSession
    warehouse.ensure_namespace(namespace)
    ok: dict[str, bool] = {}
    report: list[tuple] = []
    for model in BUILD_ORDER:
        name = published_name(model)
        if not all(ok.get(dep, False) for dep in MODEL_DEPENDENCIES[model]):
            ok[model] = False
            report.append((name, SKIPPED, None, None))
            continue
        if model in MART_TABLES:
            version = warehouse.write_version(models.relation(model), namespace, name)
            if stop_at == model:
                raise BuildStopped(model)
            warehouse.publish_version(namespace, name, version)
            built = warehouse.table(namespace, name)
        else:
            if stop_at == model:
                raise BuildStopped(model)
            _register(models, model)
            if model == "tickets_resolved":
                # The checks and both marts read it; free text is of no use to them.
                models.tickets_resolved = written_once(models.tickets_resolved.drop(*UNUSED_TEXT), "resolved-tickets")
            built = models.relation(model)
        failed = 0
        if checks_for(model):
            checks = quality_report(lambda _m, b=built: b, models=[model]).collect()
            failed = sum(1 for c in checks if not c["passed"])
        ok[model] = failed == 0
        report.append((name, BUILT, built.count(), failed))
    return spark.createDataFrame(report, BUILD_REPORT_SCHEMA)


def rebuild_after_stop(models: SupportModels, warehouse: Warehouse, stop_at: str, namespace: str = ANALYTICS_NAMESPACE) -> DataFrame:
    """Run a build that stops at ``stop_at``, then a complete build; returns the complete build's report."""
    try:
        warehouse_build(models, warehouse, namespace, stop_at=stop_at)
    except BuildStopped:
        pass
    warehouse.discard_unpublished()
    return warehouse_build(models, warehouse, namespace)


# --- reference SQL (DuckDB) --------------------------------------------------------

_MODEL_CTE = {"stg_tickets": "stg_tickets_h"}

PUBLISH_VIEWS_SQL = f"WITH {MODEL_CTES_SQL} " + "\nUNION ALL\n".join(
    f"SELECT '{view}' AS view_name, count(*) AS rows FROM {_MODEL_CTE.get(model, model)}"
    for model, view in VIEW_NAMES.items()
)

PUBLISH_MARTS_SQL = f"WITH {MODEL_CTES_SQL} " + "\nUNION ALL\n".join(
    f"SELECT '{table}' AS table_name, count(*) AS rows FROM {model}" for model, table in MART_TABLES.items()
)

INVESTOR_SUPPORT_END_TO_END_SQL = f"""WITH {MODEL_CTES_SQL}
SELECT investor_id, direct_tickets, rm_raised_tickets, total_tickets, open_tickets, resolved_tickets,
       avg_resolution_hours, avg_resolution_hours_label
FROM investor_support_activity"""

FUND_CLOSE_PRESSURE_END_TO_END_SQL = f"""WITH {MODEL_CTES_SQL}
SELECT close_id, tickets_in_28d_pre_close, urgent_tickets_in_28d_pre_close, high_priority_tickets_in_28d_pre_close,
       investor_tickets_in_28d_pre_close, rm_tickets_in_28d_pre_close, pre_close_pressure_rating
FROM fund_close_pressure"""

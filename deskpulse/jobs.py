"""Runnable jobs: each takes a Spark session and the folder of raw tables.

Every job reads the six raw support-desk tables (``<name>.parquet``) from the
given folder, builds what it needs with the library's DataFrame functions and
returns the result as a lazy DataFrame. Jobs that write tables or run streams
do so under a fresh folder inside the session's shared checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deskpulse.models import SupportModels
from deskpulse.operators import approx, backlog, candidates, diagnostics, durations, forecast, identity, labels, marts, mentions, quality, reports
from deskpulse.operators.staging import stg_tickets as staged_tickets
from deskpulse.plans import build, history, incremental, loading
from deskpulse.plans.refresh import MartRefresh, latest_versions
from deskpulse.session import run_folder, shared_folder, use_utc
from deskpulse.sources.warehouse import Warehouse
from deskpulse.sources.schemas import TICKET_EXPORTS
from deskpulse.sources.tables import read_raw_tables, table_path


def models_for(spark: SparkSession, tables_dir: str) -> SupportModels:
    """The models over the raw tables of ``tables_dir``, tickets spread over all cores."""
    use_utc(spark)
    return SupportModels(read_raw_tables(spark, tables_dir, spark.sparkContext.defaultParallelism))


def stg_tickets(spark: SparkSession, tables_dir: str) -> DataFrame:
    return models_for(spark, tables_dir).stg_tickets


def stg_investors(spark: SparkSession, tables_dir: str) -> DataFrame:
    return models_for(spark, tables_dir).stg_investors


def stg_relationship_managers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return models_for(spark, tables_dir).stg_relationship_managers


def stg_entities(spark: SparkSession, tables_dir: str) -> DataFrame:
    return models_for(spark, tables_dir).stg_entities


def stg_partners(spark: SparkSession, tables_dir: str) -> DataFrame:
    return models_for(spark, tables_dir).stg_partners


def stg_fund_closes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return models_for(spark, tables_dir).stg_fund_closes


def investors_enriched(spark: SparkSession, tables_dir: str) -> DataFrame:
    return models_for(spark, tables_dir).investors_enriched


def tickets_resolved(spark: SparkSession, tables_dir: str) -> DataFrame:
    return models_for(spark, tables_dir).tickets_resolved


def unmatched_tickets(spark: SparkSession, tables_dir: str) -> DataFrame:
    return identity.unmatched_tickets(models_for(spark, tables_dir).tickets_resolved)


def direct_ticket_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    return models_for(spark, tables_dir).direct_ticket_metrics


def rm_ticket_attribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    return models_for(spark, tables_dir).rm_ticket_attribution


def investor_support_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    return models_for(spark, tables_dir).investor_support_activity


def pre_close_ticket_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    m = models_for(spark, tables_dir)
    return marts.pre_close_ticket_counts(m.stg_fund_closes, m.tickets_resolved)


def fund_close_pressure(spark: SparkSession, tables_dir: str) -> DataFrame:
    return models_for(spark, tables_dir).fund_close_pressure


def pressure_window_sweep(spark: SparkSession, tables_dir: str) -> DataFrame:
    m = models_for(spark, tables_dir)
    return marts.pressure_window_sweep(m.stg_fund_closes, m.tickets_resolved)


# --- reports -------------------------------------------------------------------


def top_investors(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.top_investors(models_for(spark, tables_dir).investor_support_activity)


def segment_demand(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.segment_demand(models_for(spark, tables_dir).investor_support_activity)


def pressure_calendar(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.pressure_calendar(models_for(spark, tables_dir).fund_close_pressure)


def live_workload(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.live_workload(models_for(spark, tables_dir).tickets_resolved)


def rm_workload(spark: SparkSession, tables_dir: str) -> DataFrame:
    m = models_for(spark, tables_dir)
    return reports.rm_workload(m.tickets_resolved, m.investors_enriched, m.stg_relationship_managers)


def rm_support_mart(spark: SparkSession, tables_dir: str) -> DataFrame:
    m = models_for(spark, tables_dir)
    return reports.rm_support_mart(m.tickets_resolved, m.investors_enriched, m.stg_relationship_managers)


def requester_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.requester_summary(models_for(spark, tables_dir).tickets_resolved)


def top_requesters(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.top_requesters(models_for(spark, tables_dir).tickets_resolved)


def null_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    m = models_for(spark, tables_dir)
    return reports.null_profile(m.stg_tickets, m.investors_enriched)


def kyc_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.kyc_distribution(models_for(spark, tables_dir).stg_entities)


def partner_label_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.partner_label_variants(models_for(spark, tables_dir).stg_tickets)


def tag_ticket_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.tag_ticket_counts(models_for(spark, tables_dir).stg_tickets)


def partner_support_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    m = models_for(spark, tables_dir)
    return reports.partner_support_summary(m.tickets_resolved, m.stg_entities, m.stg_relationship_managers)


def daily_ticket_volume(spark: SparkSession, tables_dir: str) -> DataFrame:
    m = models_for(spark, tables_dir)
    return reports.daily_ticket_volume(m.stg_tickets, m.stg_fund_closes)


def weekly_volume_vs_closes(spark: SparkSession, tables_dir: str) -> DataFrame:
    m = models_for(spark, tables_dir)
    return reports.weekly_volume_vs_closes(m.stg_tickets, m.stg_fund_closes)


def resolution_sla_breaches(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.resolution_sla_breaches(models_for(spark, tables_dir).tickets_resolved)


def kyc_ticket_demand(spark: SparkSession, tables_dir: str) -> DataFrame:
    m = models_for(spark, tables_dir)
    return reports.kyc_ticket_demand(m.tickets_resolved, m.stg_entities)


def unknown_requester_domains(spark: SparkSession, tables_dir: str) -> DataFrame:
    m = models_for(spark, tables_dir)
    return reports.unknown_requester_domains(m.tickets_resolved, m.stg_investors, m.stg_relationship_managers)


def ticket_arrival_heatmap(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.ticket_arrival_heatmap(models_for(spark, tables_dir).stg_tickets)


def rm_escalation_queue(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.rm_escalation_queue(models_for(spark, tables_dir).tickets_resolved)


# --- diagnostics -----------------------------------------------------------------


def duplicate_ticket_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    return diagnostics.duplicate_ticket_ids(models_for(spark, tables_dir).raw.tickets)


def email_collision_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    m = models_for(spark, tables_dir)
    return diagnostics.email_collision_report(m.stg_investors, m.stg_relationship_managers, m.stg_tickets)


def orphan_investors(spark: SparkSession, tables_dir: str) -> DataFrame:
    m = models_for(spark, tables_dir)
    return diagnostics.orphan_investors(m.stg_investors, m.stg_entities, m.stg_partners, m.tickets_resolved)


def dangling_rm_references(spark: SparkSession, tables_dir: str) -> DataFrame:
    m = models_for(spark, tables_dir)
    return diagnostics.dangling_rm_references(m.stg_investors, m.stg_relationship_managers)


def rms_without_investors(spark: SparkSession, tables_dir: str) -> DataFrame:
    m = models_for(spark, tables_dir)
    return diagnostics.rms_without_investors(m.tickets_resolved, m.investors_enriched, m.stg_relationship_managers)


def grain_guards(spark: SparkSession, tables_dir: str) -> DataFrame:
    m = models_for(spark, tables_dir)
    return diagnostics.grain_guards(
        m.stg_investors, m.investors_enriched, m.investor_support_activity, m.stg_fund_closes, m.fund_close_pressure
    )


# --- data checks -----------------------------------------------------------------


def check_unique(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.check_unique(models_for(spark, tables_dir).relation)


def check_not_null(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.check_not_null(models_for(spark, tables_dir).relation)


def check_accepted_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.check_accepted_values(models_for(spark, tables_dir).relation)


def quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.quality_report(models_for(spark, tables_dir).relation)


# --- loading, publishing and building -----------------------------------------------


def _warehouse(spark: SparkSession) -> Warehouse:
    return Warehouse(spark, run_folder(spark, "warehouse"))


def load_replace(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Replace the six raw tables twice from the given tables; report the published row counts."""
    m = models_for(spark, tables_dir)
    wh = _warehouse(spark)
    loading.load_replace(m.raw.by_name(), wh)
    return loading.load_replace(m.raw.by_name(), wh)


def load_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return loading.load_report(models_for(spark, tables_dir).raw.by_name())


def publish_views(spark: SparkSession, tables_dir: str) -> DataFrame:
    return build.publish_views(models_for(spark, tables_dir))


def publish_marts(spark: SparkSession, tables_dir: str) -> DataFrame:
    m = models_for(spark, tables_dir)
    wh = _warehouse(spark)
    build.publish_marts(m, wh)
    return build.publish_marts(m, wh)


def investor_support_end_to_end(spark: SparkSession, tables_dir: str) -> DataFrame:
    table = build.write_mart(models_for(spark, tables_dir), "investor_support_activity", _warehouse(spark))
    return table.select(
        "investor_id",
        "direct_tickets",
        "rm_raised_tickets",
        "total_tickets",
        "open_tickets",
        "resolved_tickets",
        "avg_resolution_hours",
        "avg_resolution_hours_label",
    )


def fund_close_pressure_end_to_end(spark: SparkSession, tables_dir: str) -> DataFrame:
    table = build.write_mart(models_for(spark, tables_dir), "fund_close_pressure", _warehouse(spark))
    return table.select(
        "close_id",
        "tickets_in_28d_pre_close",
        "urgent_tickets_in_28d_pre_close",
        "high_priority_tickets_in_28d_pre_close",
        "investor_tickets_in_28d_pre_close",
        "rm_tickets_in_28d_pre_close",
        "pre_close_pressure_rating",
    )


def warehouse_build(spark: SparkSession, tables_dir: str) -> DataFrame:
    return build.warehouse_build(models_for(spark, tables_dir), _warehouse(spark))


def rebuild_after_stop(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A build stopped part way through staging, then run again to the end."""
    return build.rebuild_after_stop(models_for(spark, tables_dir), _warehouse(spark), stop_at="stg_entities")


def _ticket_exports(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, TICKET_EXPORTS))


def nightly_mart_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build both marts, merge the nightly ticket exports into them, and return the investor mart's counts.

    The exports are merged twice, as after a run whose success wasn't noticed; the second time finds nothing newer.
    """
    refresh = MartRefresh(models_for(spark, tables_dir).raw, _warehouse(spark))
    refresh.build()
    exports = _ticket_exports(spark, tables_dir)
    refresh.merge_exports(exports)
    refresh.merge_exports(exports)
    return refresh.investor_mart().select("investor_id", *marts.INVESTOR_MART_COLUMNS[14:25])


def unknown_requester_candidates(spark: SparkSession, tables_dir: str) -> DataFrame:
    m = models_for(spark, tables_dir)
    columns = ["requester_email", "ticket_id"]
    tickets = m.raw.tickets.select(*columns).unionByName(_ticket_exports(spark, tables_dir).select(*columns))
    return candidates.unknown_requester_candidates(tickets, m.stg_investors, m.stg_relationship_managers)


def fund_mention_pressure(spark: SparkSession, tables_dir: str) -> DataFrame:
    m = models_for(spark, tables_dir)
    return mentions.fund_mention_pressure(m.stg_fund_closes, m.stg_tickets)


def ticket_backlog_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    use_utc(spark)
    return backlog.ticket_backlog_history(_ticket_exports(spark, tables_dir))


def resolution_time_curve(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How long tickets of each priority take, from the latest state of every ticket in any export."""
    exports = _ticket_exports(spark, tables_dir)

    def without(rows: DataFrame, *columns: str) -> DataFrame:
        return rows.withColumns({c: F.lit(None).cast("string") for c in columns})

    # Who asked and what about only matters for telling which row of a ticket in the full export is the latest; tags and label not even there.
    states = history.full_export_states(without(models_for(spark, tables_dir).raw.tickets, "tags", "partner_label"))
    states = states.unionByName(exports.select(*states.columns))
    current = staged_tickets(latest_versions(without(states, "requester_email", "requester_name", "subject", "tags", "partner_label")))
    last_export = exports.agg(F.max("exported_at")).first()[0]
    until = F.lit(last_export or history.FULL_EXPORT_AT).cast("timestamp")
    return durations.resolution_time_curve(current, until)


# --- current state, approximations, forecast, label resolution -------------------------


def ticket_upsert_merge(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One current version per ticket id from the repeated rows of the ticket export."""
    return incremental.current_ticket_state(models_for(spark, tables_dir).stg_tickets)


def approx_requester_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx.approx_requester_summary(models_for(spark, tables_dir).tickets_resolved)


def approx_resolution_percentiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx.approx_resolution_percentiles(models_for(spark, tables_dir).tickets_resolved)


def approx_top_requesters(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx.approx_top_requesters(models_for(spark, tables_dir).stg_tickets)


def close_pressure_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    m = models_for(spark, tables_dir)
    shared_folder(spark)
    return forecast.close_pressure_forecast(m.stg_fund_closes, m.tickets_resolved)


def close_forecast_backtest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far earlier forecasts of pre-close tickets would have been from what came."""
    m = models_for(spark, tables_dir)
    return forecast.forecast_backtest(m.stg_fund_closes, m.tickets_resolved)


def partner_label_resolution(spark: SparkSession, tables_dir: str) -> DataFrame:
    m = models_for(spark, tables_dir)
    return labels.partner_label_resolution(m.stg_tickets, m.stg_partners)

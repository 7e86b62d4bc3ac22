"""Keeping both marts up to date as tickets change, without reading all tickets again.

Next to the marts, a refresh keeps what they are made of: ticket counts per
requester and per day. A changed ticket leaves the counts of its old version and
enters those of its new one, so a night's work grows with the night's tickets. Only
where a first or last ticket of an investor has gone are that investor's tickets
looked up again. Mart rows that no change touches are carried over as they are.

Stored tickets are never rewritten: new versions are kept in folders of their own,
and the latest one of each ticket counts. All tables of one refresh are written
first and then named together in one small table, which is replaced atomically. A
refresh that stops before this has no effect; one that stops after it is finished by
the next.
"""

from __future__ import annotations

import uuid
from functools import cached_property, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from deskpulse.functions.text import trim_lower
from deskpulse.functions.time import parse_utc_timestamp
from deskpulse.models import SupportModels
from deskpulse.operators import marts
from deskpulse.operators.identity import INVESTOR, RELATIONSHIP_MANAGER
from deskpulse.operators.joins import DIRECTORY_BROADCAST_MAX_ROWS, broadcast_if_small, directory_join
from deskpulse.plans.build import MART_TABLES
from deskpulse.session import written_once
from deskpulse.sources.schemas import TICKETS
from deskpulse.sources.tables import RawTables, conform
from deskpulse.sources.warehouse import ANALYTICS_NAMESPACE, Warehouse

INVESTOR_MART, PRESSURE_MART = MART_TABLES["investor_support_activity"], MART_TABLES["fund_close_pressure"]
REQUESTERS, DAYS = "refresh_requesters", "refresh_days"
PUBLISHED = (INVESTOR_MART, PRESSURE_MART, REQUESTERS, DAYS)
#: Names the folders that make up the current state: the tables above, tickets added, and newer versions of tickets.
STATE, STATE_SCHEMA = "refresh_state", "part string, path string, batch string"
ADDED, VERSIONS = "added", "versions"

_REQUESTER_KEYS = ["requester_type", "key"]
_REQUESTER_COUNTS = ["n", "n_open", "n_resolved", "n_urgent", "n_high", marts.HOURS_SUM, marts.HOURS_N]
_DAY_COUNTS = ["n_all", "n_urgent", "n_high", "n_investor", "n_rm"]
_VERSION = ["exported_at", "export_row_id"]


def latest_versions(exports: DataFrame) -> DataFrame:
    """The row of each ``ticket_id`` that was exported last; of one export's rows, the one with the greatest ``export_row_id``.

    Rows without a ``ticket_id`` can't be matched and are left out.
    """
    rest = [c for c in exports.columns if c not in ("ticket_id", *_VERSION)]
    last = exports.where("ticket_id IS NOT NULL").groupBy("ticket_id").agg(F.max(F.struct(*_VERSION, *rest)).alias("last"))
    return last.select("ticket_id", "last.*").select(*exports.columns)


def _added_up(old: DataFrame, new: DataFrame, keys: list[str], counts: list[str]) -> DataFrame:
    """Per key, ``new`` minus ``old``."""
    change = new.select(*keys, *counts).unionByName(old.select(*keys, *[(-F.col(c)).alias(c) for c in counts]))
    return change.groupBy(*keys).agg(*[F.coalesce(F.sum(c), F.lit(0)).cast("bigint").alias(c) for c in counts])


class MartRefresh:
    """Both marts over stored tickets that change: ``build`` once, then ``merge_exports`` or ``add_tickets``.

    The directories (investors, relationship managers, entities, partners, closes) are
    taken as they are in ``raw``; after changes to them, ``build`` again.
    """

    def __init__(self, raw: RawTables, warehouse: Warehouse, namespace: str = ANALYTICS_NAMESPACE):
        self.raw, self.warehouse, self.namespace = raw, warehouse, namespace
        self.spark = warehouse.spark

    @cached_property
    def _directories(self) -> SupportModels:
        return SupportModels(self.raw)

    def investor_mart(self) -> DataFrame:
        return self.warehouse.table(self.namespace, INVESTOR_MART)

    def pressure_mart(self) -> DataFrame:
        return self.warehouse.table(self.namespace, PRESSURE_MART)

    # --- state ---------------------------------------------------------------------

    def _parts(self) -> list[tuple[str, str, str | None]]:
        """The rows of the state table: four tables and a folder for each batch merged so far."""
        return [tuple(r) for r in self.warehouse.table(self.namespace, STATE).collect()]

    def _read(self, parts: list[tuple[str, str, str | None]], part: str) -> DataFrame | None:
        paths = [p for name, p, _ in parts if name == part]
        return self.spark.read.parquet(*paths) if paths else None

    def _commit(self, tables: dict[str, DataFrame], batches: list[tuple[str, str, str | None]]) -> None:
        written = [(name, self.warehouse.write_version(df, self.namespace, name), None) for name, df in tables.items()]
        state = self.spark.createDataFrame([*written, *batches], STATE_SCHEMA).coalesce(1)
        self.warehouse.replace_table(state, self.namespace, STATE)
        self._publish(written)

    def _publish(self, parts: list[tuple[str, str, str | None]]) -> None:
        """Let each table's name show the version that the state names; does nothing where it does."""
        for name, path, _ in parts:
            if name in PUBLISHED:
                self.warehouse.publish_version(self.namespace, name, path)

    def _save(self, rows: DataFrame, part: str) -> str:
        path = f"{self.warehouse.root}/{self.namespace}/refresh_{part}/{uuid.uuid4().hex}"
        rows.write.parquet(path)
        return path

    # --- tickets -------------------------------------------------------------------

    def current_tickets(self) -> DataFrame:
        """The stored tickets as raw rows, each merged ticket in its latest version."""
        return self._tickets(self._parts())

    def _tickets(self, parts: list[tuple[str, str, str | None]], ids: DataFrame | None = None) -> DataFrame:
        """Current raw ticket rows, of the given ``ticket_id`` values only if there are any given."""
        added, versions = self._read(parts, ADDED), self._read(parts, VERSIONS)
        stored = self.raw.tickets if added is None else self.raw.tickets.unionByName(added)
        if ids is not None:
            low, high = ids.agg(F.min("ticket_id"), F.max("ticket_id")).first()
            ids = broadcast_if_small(ids, DIRECTORY_BROADCAST_MAX_ROWS)
            # Ids rise over time, so their bounds spare most row groups of the scan.
            stored = stored.where(F.col("ticket_id").between(low, high)).join(ids, "ticket_id", "left_semi")
            versions = versions and versions.join(ids, "ticket_id", "left_semi")
        if versions is None:
            return stored
        replaced = broadcast_if_small(versions.select("ticket_id").distinct(), DIRECTORY_BROADCAST_MAX_ROWS)
        kept = stored.join(replaced, "ticket_id", "left_anti").select(*stored.columns)
        return kept.unionByName(latest_versions(versions).select(*stored.columns))

    def _rolled_up(self, models: SupportModels) -> DataFrame:
        """The models' tickets counted per requester and per day, in one pass."""
        return written_once(marts.ticket_rollup(models.tickets_resolved), "refresh-tickets")

    # --- building and merging ----------------------------------------------------------

    def build(self) -> None:
        """Build both marts from all tickets of ``raw``, forgetting earlier batches."""
        m = self._directories
        counted = self._rolled_up(m)
        requesters, days = marts.requester_rollup(counted), marts.daily_labelled_counts(counted)
        tables = {
            INVESTOR_MART: marts.investor_support_activity_from_rollup(m.investors_enriched, requesters),
            PRESSURE_MART: marts.fund_close_pressure_from_days(m.stg_fund_closes, days),
            REQUESTERS: requesters,
            DAYS: days,
        }
        self._commit(tables, [])

    def merge_exports(self, exports: DataFrame) -> int:
        """Replace each exported ticket's stored rows by its latest version; returns how many tickets changed.

        ``exports`` has the ticket columns, ``exported_at`` and ``export_row_id``. Exports may be merged
        in any order, in any number of runs and repeatedly: a version counts only if it is later than the stored one.
        """
        parts = self._parts()
        self._publish(parts)
        rows = conform(exports, TICKETS).columns
        latest, stored = latest_versions(exports.select(*rows, *_VERSION)), self._read(parts, VERSIONS)
        if stored is not None:
            known = stored.groupBy("ticket_id").agg(F.max(F.struct(*_VERSION)).alias("known"))
            latest = latest.join(known, "ticket_id", "left").where(F.col("known").isNull() | (F.struct(*_VERSION) > F.col("known")))
        path = self._save(latest.select(*rows, *_VERSION), VERSIONS)
        fresh = self.spark.read.parquet(path)
        changed = fresh.count()
        if changed:
            gone = self._tickets(parts, fresh.select("ticket_id"))
            self._apply(parts, (VERSIONS, path, None), gone, fresh.drop(*_VERSION))
        return changed

    def add_tickets(self, tickets: DataFrame, batch: str) -> bool:
        """Add ticket rows to the stored ones, whatever their ids; returns false if ``batch`` was added before."""
        parts = self._parts()
        self._publish(parts)
        if any(name == ADDED and known == batch for name, _, known in parts):
            return False
        path = self._save(conform(tickets, TICKETS), ADDED)
        self._apply(parts, (ADDED, path, batch), None, self.spark.read.parquet(path))
        return True

    def _apply(self, parts: list[tuple], merged: tuple, gone: DataFrame | None, come: DataFrame) -> None:
        come = self._rolled_up(SupportModels(self.raw.replace(tickets=come)))
        gone = come.limit(0) if gone is None else self._rolled_up(SupportModels(self.raw.replace(tickets=gone)))
        batches = [*(p for p in parts if p[0] in (ADDED, VERSIONS)), merged]
        requesters, touched = self._requesters(parts, batches, gone, come)
        days, changed_days = self._days(parts, gone, come)
        tables = {
            INVESTOR_MART: self._investor_mart(parts, requesters, touched),
            PRESSURE_MART: self._pressure_mart(parts, days, changed_days),
            REQUESTERS: requesters,
            DAYS: days,
        }
        self._commit(tables, batches)

    def _requesters(self, parts: list[tuple], batches: list[tuple], gone: DataFrame, come: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Counts per requester after the change, and the keys of those it touches."""
        old, new = marts.requester_rollup(gone), marts.requester_rollup(come)
        change = _added_up(old, new, _REQUESTER_KEYS, _REQUESTER_COUNTS).select(*_REQUESTER_KEYS, *[F.col(c).alias(f"d_{c}") for c in _REQUESTER_COUNTS])
        change = change.join(new.select(*_REQUESTER_KEYS, F.col("first_at").alias("new_first"), F.col("last_at").alias("new_last")), _REQUESTER_KEYS, "left")
        change = change.join(old.select(*_REQUESTER_KEYS, F.col("first_at").alias("old_first"), F.col("last_at").alias("old_last")), _REQUESTER_KEYS, "left")
        change = written_once(change, "refresh-change")
        joined = self._read(parts, REQUESTERS).join(change, _REQUESTER_KEYS, "full_outer")

        def count(name: str) -> Column:
            return (F.coalesce(F.col(name), F.lit(0)) + F.coalesce(F.col(f"d_{name}"), F.lit(0))).cast("bigint").alias(name)

        lost = (F.col("requester_type") == INVESTOR) & ((F.col("old_first") <= F.col("first_at")) | (F.col("old_last") >= F.col("last_at")))
        updated = joined.select(
            *_REQUESTER_KEYS,
            *[count(c) for c in _REQUESTER_COUNTS],
            F.least("first_at", "new_first").alias("first_at"),
            F.greatest("last_at", "new_last").alias("last_at"),
            F.coalesce(lost, F.lit(False)).alias("lost"),
        )
        updated = written_once(updated.where("n > 0"), "refresh-requesters")
        spans = self._spans(batches, updated.where("lost").select(F.col("key").alias("investor_id")))
        found = updated.join(spans, (F.col("key") == F.col("investor_id")) & F.col("lost"), "left")
        ends = [F.when(F.col("lost"), F.col(f"{c}_found")).otherwise(F.col(c)).alias(c) for c in ("first_at", "last_at")]
        found = found.select(*_REQUESTER_KEYS, *_REQUESTER_COUNTS, *ends).select(*new.columns)
        return written_once(found, "refresh-requesters"), change.select(*_REQUESTER_KEYS)

    def _spans(self, batches: list[tuple], investors: DataFrame) -> DataFrame:
        """First and last ticket of some investors, from the stored tickets; reads nothing if there are none."""
        emails = self._directories.stg_investors.join(investors, "investor_id", "left_semi").select("investor_id", "email")
        emails = written_once(emails, "refresh-emails")
        if emails.isEmpty():
            return investors.limit(0).selectExpr("investor_id", "CAST(NULL AS timestamp) first_at_found", "CAST(NULL AS timestamp) last_at_found")
        tickets = self._tickets(batches).select(trim_lower("requester_email").alias("sender"), parse_utc_timestamp("created_at").alias("at"))
        sent = directory_join(tickets, emails, "sender", "email", "inner", ["at"])
        return sent.groupBy("investor_id").agg(F.min("at").alias("first_at_found"), F.max("at").alias("last_at_found"))

    def _investor_mart(self, parts: list[tuple], requesters: DataFrame, touched: DataFrame) -> DataFrame:
        enriched = self._directories.investors_enriched
        keys = {"investor_id": INVESTOR, "relationship_manager_id": RELATIONSHIP_MANAGER}
        affected = [
            enriched.join(broadcast_if_small(touched.where(F.col("requester_type") == kind).select(F.col("key").alias(column)), DIRECTORY_BROADCAST_MAX_ROWS), column, "left_semi").select("investor_id")
            for column, kind in keys.items()
        ]
        ids = written_once(reduce(DataFrame.union, affected).distinct(), "refresh-investors")
        renewed = marts.investor_support_activity_from_rollup(enriched.join(ids, "investor_id", "left_semi"), requesters)
        kept = self._read(parts, INVESTOR_MART).join(ids, "investor_id", "left_anti")
        return renewed.unionByName(kept)

    def _days(self, parts: list[tuple], gone: DataFrame, come: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Labelled tickets per day after the change, and the days that it touches."""
        old, new = marts.daily_labelled_counts(gone), marts.daily_labelled_counts(come)
        change = _added_up(old, new, ["day"], _DAY_COUNTS).where(reduce(Column.__or__, [F.col(c) != 0 for c in _DAY_COUNTS]))
        change = written_once(change, "refresh-change")
        days = self._read(parts, DAYS).unionByName(change).groupBy("day").agg(*[F.sum(c).alias(c) for c in _DAY_COUNTS])
        return written_once(days.where("n_all > 0"), "refresh-days"), change

    def _pressure_mart(self, parts: list[tuple], days: DataFrame, changed: DataFrame) -> DataFrame:
        closes = self._directories.stg_fund_closes
        dates = written_once(marts.dates_within_reach(closes, changed).toDF("scheduled_close_date"), "refresh-dates")
        renewed = marts.fund_close_pressure_from_days(closes.join(dates, "scheduled_close_date", "left_semi"), days)
        kept = self._read(parts, PRESSURE_MART).join(dates, "scheduled_close_date", "left_anti")
        return renewed.unionByName(kept)


# Reference SQL (DuckDB): the investor mart built anew from the tickets with every export merged in.
_MERGED_TICKETS_SQL = """merged_tickets AS (
  SELECT * FROM freshdesk_tickets WHERE ticket_id NOT IN (SELECT ticket_id FROM ticket_exports)
  UNION ALL
  SELECT * EXCLUDE (export_row_id, exported_at) FROM ticket_exports
  QUALIFY row_number() OVER (PARTITION BY ticket_id ORDER BY exported_at DESC, export_row_id DESC) = 1
)"""
NIGHTLY_MART_REFRESH_SQL = f"""WITH {_MERGED_TICKETS_SQL}, {marts.MODEL_CTES_SQL.replace('FROM freshdesk_tickets', 'FROM merged_tickets')}
SELECT {', '.join(('investor_id', *marts.INVESTOR_MART_COLUMNS[14:25]))} FROM investor_support_activity"""

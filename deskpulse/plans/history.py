"""Every ticket's past states, each with the period in which it was valid.

What each export said of a ticket is kept, also where it said nothing new: an
export that arrives late can part two equal states, and both must then be known.

Most tickets never change after the full export. They are written once, stored by
ticket; only tickets that a nightly export names are followed in a table of their
own, which each load writes anew. The history is a view of both.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from deskpulse.operators.staging import stg_tickets
from deskpulse.plans.incremental import current_ticket_state
from deskpulse.sources.schemas import RAW_SCHEMAS, TICKETS
from deskpulse.sources.warehouse import Warehouse

# When the full ticket table was exported; the nightly exports follow it.
FULL_EXPORT_AT = "2026-01-01 00:00:00Z"
NAMESPACE = "history"
FULL_EXPORT, FOLLOWED, PERIODS = "full_export", "followed_tickets", "ticket_history"

_TICKET = RAW_SCHEMAS[TICKETS].fieldNames()
_STATE = [*_TICKET, "exported_at", "export_row_id"]


def full_export_states(raw_tickets: DataFrame, exported_at: str = FULL_EXPORT_AT) -> DataFrame:
    """The latest raw row of each ticket in the full export, in the form of a nightly export."""
    # Raw rows are brought together before they are cleaned and compared: they travel once, without their cleaned copies.
    stored = raw_tickets.repartition("ticket_id").withColumn("stored", F.struct(*_TICKET))
    latest = current_ticket_state(stg_tickets(stored, keep=("stored",)))
    return latest.select("stored.*", F.lit(exported_at).cast("timestamp").alias("exported_at"), F.lit(-1).cast("bigint").alias("export_row_id"))


def one_state_per_export(exports: DataFrame) -> DataFrame:
    """Of several rows of a ticket in one export, the one with the greatest ``export_row_id``."""
    rest = [c for c in _TICKET if c != "ticket_id"]
    last = exports.groupBy("ticket_id", "exported_at").agg(F.max(F.struct("export_row_id", *rest)).alias("last"))
    return last.select("ticket_id", "exported_at", "last.*").select(*_TICKET, "exported_at", "export_row_id")


def in_order_of_export(states: DataFrame) -> DataFrame:
    """All states, with ``changed`` if the one before differs, and ``valid_to``, when the next change came."""
    by_time = Window.partitionBy("ticket_id").orderBy("exported_at")
    told = states.withColumn("state", F.struct(*_TICKET))
    changes = told.withColumn("changed", ~F.lag("state").over(by_time).eqNullSafe(F.col("state"))).drop("state")
    later = Window.partitionBy("ticket_id").orderBy(F.desc("exported_at")).rowsBetween(Window.unboundedPreceding, -1)
    return changes.withColumn("valid_to", F.last(F.when(F.col("changed"), F.col("exported_at")), ignorenulls=True).over(later))


def valid_periods(states: DataFrame) -> DataFrame:
    """Raw ticket columns with ``valid_from`` and ``valid_to`` (null for the current state), one row for each change."""
    return in_order_of_export(states).where("changed").select(*_TICKET, F.col("exported_at").alias("valid_from"), "valid_to")


class TicketHistory:
    """The history table in a warehouse. Exports may be added in any order, and more than once."""

    def __init__(self, warehouse: Warehouse):
        self.warehouse = warehouse

    def periods(self) -> DataFrame:
        """The history: raw ticket columns with ``valid_from`` and ``valid_to``."""
        return self.warehouse.table(NAMESPACE, PERIODS)

    def start(self, raw_tickets: DataFrame, exported_at: str = FULL_EXPORT_AT) -> DataFrame:
        """Write the history anew from a full export. Until this returns, an older history may be read in part."""
        # Rows without an id can't be found again by it, so they are always followed.
        nameless = full_export_states(raw_tickets.where("ticket_id IS NULL"), exported_at)
        self.warehouse.replace_table(in_order_of_export(nameless), NAMESPACE, FOLLOWED)
        named = full_export_states(raw_tickets.where("ticket_id IS NOT NULL"), exported_at)
        self.warehouse.replace_bucketed(named, NAMESPACE, FULL_EXPORT, "ticket_id")
        columns = ", ".join(_TICKET)
        self.warehouse.spark.sql(f"""CREATE OR REPLACE VIEW {NAMESPACE}.{PERIODS} AS
            SELECT /*+ SHUFFLE_HASH(followed) */ {columns}, exported_at AS valid_from, CAST(NULL AS TIMESTAMP) AS valid_to
            FROM {NAMESPACE}.{FULL_EXPORT} LEFT ANTI JOIN (SELECT DISTINCT ticket_id AS id FROM {NAMESPACE}.{FOLLOWED}) followed ON ticket_id = id
            UNION ALL SELECT {columns}, exported_at, valid_to FROM {NAMESPACE}.{FOLLOWED} WHERE changed""")
        return self.periods()

    def add(self, exports: DataFrame) -> DataFrame:
        """Give the states of nightly exports their place between those already known."""
        exports, known = exports.select(*_STATE), self.warehouse.table(NAMESPACE, FOLLOWED).select(*_STATE)
        if not _any_news(exports, known):
            return self.periods()
        named = exports.select("ticket_id").distinct().hint("shuffle_hash")
        before = self.warehouse.table(NAMESPACE, FULL_EXPORT).join(named, "ticket_id", "left_semi").select(*_STATE)
        # All states of a ticket meet once, for picking one per export and for their order.
        states = one_state_per_export(known.unionByName(before).unionByName(exports).repartition("ticket_id"))
        self.warehouse.replace_table(in_order_of_export(states), NAMESPACE, FOLLOWED)
        return self.periods()


def _any_news(exports: DataFrame, known: DataFrame) -> bool:
    """Whether ``exports`` hold a row that is neither known nor superseded within its export."""
    keys = ["ticket_id", "exported_at", "export_row_id"]
    new = exports.select(*keys, F.xxhash64(*_TICKET).alias("content"))
    old = known.select(*[F.col(c).alias(f"known_{c}") for c in keys], F.xxhash64(*_TICKET).alias("known_content"))
    same_export = F.col("ticket_id").eqNullSafe(F.col("known_ticket_id")) & F.col("exported_at").eqNullSafe(F.col("known_exported_at"))
    same_row = F.col("export_row_id").eqNullSafe(F.col("known_export_row_id")) & (F.col("content") == F.col("known_content"))
    return not new.join(old.hint("merge"), same_export & (same_row | (F.col("known_export_row_id") > F.col("export_row_id"))), "left_anti").isEmpty()

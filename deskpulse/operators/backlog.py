"""The desk's open workload over time, from ticket states as they were exported.

A ticket only changes the totals when it is exported, so each of its states is
turned into what it adds to or takes from them. These changes are summed per export
and then over time: no ticket is repeated for the exports in which it is missing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from deskpulse.functions.metrics import is_open, is_resolved


def ticket_backlog_history(exports: DataFrame) -> DataFrame:
    """Per export time: open tickets by then, and tickets newly seen, resolved and reopened since the export before.

    Of several rows of a ticket in one export, the one with the greatest
    ``export_row_id`` counts. Exports may arrive in any order.
    """
    state = F.max(F.struct("export_row_id", "status", "priority")).alias("state")
    states = exports.groupBy("ticket_id", "exported_at").agg(state)
    is_urgent = is_open("state.status") & (F.col("state.priority") == "urgent")
    now = {"open": is_open("state.status"), "urgent": is_urgent, "resolved": is_resolved("state.status")}
    flags = states.select("ticket_id", "exported_at", *[F.coalesce(c, F.lit(False)).cast("int").alias(k) for k, c in now.items()])
    before = Window.partitionBy("ticket_id").orderBy("exported_at")
    changes = flags.select("*", *[F.lag(k).over(before).alias(f"was_{k}") for k in now])
    per_export = changes.groupBy("exported_at").agg(
        F.sum(F.col("open") - F.coalesce("was_open", F.lit(0))).alias("open_change"),
        F.sum(F.col("urgent") - F.coalesce("was_urgent", F.lit(0))).alias("urgent_change"),
        F.count_if(F.col("was_open").isNull()).alias("new_tickets"),
        F.sum(F.coalesce(F.col("was_open") * F.col("resolved"), F.lit(0))).alias("resolved_tickets"),
        F.sum(F.coalesce(F.col("was_resolved") * F.col("open"), F.lit(0))).alias("reopened_tickets"),
    )
    # One row per export, a few hundred a year: small enough for one task.
    so_far = Window.orderBy("exported_at")
    return per_export.select(
        "exported_at",
        F.sum("open_change").over(so_far).alias("open_tickets"),
        F.sum("urgent_change").over(so_far).alias("urgent_open_tickets"),
        "new_tickets",
        "resolved_tickets",
        "reopened_tickets",
    )


# Reference SQL (DuckDB): every ticket's state at every export.
TICKET_BACKLOG_HISTORY_SQL = """WITH moments AS (SELECT exported_at, row_number() OVER (ORDER BY exported_at) AS m FROM (SELECT DISTINCT exported_at FROM ticket_exports)),
at_moment AS (
  SELECT m, moments.exported_at, ticket_id, arg_max({'s': status, 'p': priority}, (e.exported_at, export_row_id)) AS v
  FROM moments JOIN ticket_exports e ON e.exported_at <= moments.exported_at GROUP BY ALL
)
SELECT a.exported_at, count(*) FILTER (WHERE a.v.s IN ('open', 'pending')) AS open_tickets,
       count(*) FILTER (WHERE a.v.s IN ('open', 'pending') AND a.v.p = 'urgent') AS urgent_open_tickets,
       count(*) FILTER (WHERE b.v IS NULL) AS new_tickets,
       count(*) FILTER (WHERE b.v.s IN ('open', 'pending') AND a.v.s IN ('resolved', 'closed')) AS resolved_tickets,
       count(*) FILTER (WHERE b.v.s IN ('resolved', 'closed') AND a.v.s IN ('open', 'pending')) AS reopened_tickets
FROM at_moment a LEFT JOIN at_moment b ON b.ticket_id = a.ticket_id AND b.m = a.m - 1 GROUP BY a.exported_at"""

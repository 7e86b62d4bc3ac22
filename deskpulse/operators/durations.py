"""How long tickets take, with those still open counted for as long as they have been waiting.

A mean over resolved tickets leaves out the slowest ones, which are still open.
Here each hour's share of resolved tickets is taken among those that lasted at least
as long, resolved or not, and the shares are multiplied up (the Kaplan-Meier estimate).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from deskpulse.functions.metrics import is_open
from deskpulse.functions.time import whole_hours_between
from deskpulse.operators.staging import STAGING_CTES_SQL, TICKET_STATES_CTE_SQL

LIMIT_HOURS = (24, 72, 168, 720)


def resolution_time_curve(stg_tickets: DataFrame, until: Column, limits: tuple[int, ...] = LIMIT_HOURS) -> DataFrame:
    """Per priority and limit, the estimated share of tickets that take longer, and how many tickets it rests on.

    ``until`` is the time up to which open tickets have been seen. Tickets that are
    neither resolved nor open or pending are left out. Negative hours count as 0.
    """
    resolved = F.col("resolved_at").isNotNull()
    hours = F.greatest(F.when(resolved, F.col("resolution_hours")).otherwise(whole_hours_between("created_at", until)), F.lit(0))
    seen = stg_tickets.where(resolved | is_open("status")).select("priority", hours.alias("hours"), resolved.alias("resolved"))
    by_hour = seen.groupBy("priority", "hours").agg(F.count(F.lit(1)).alias("n"), F.count_if("resolved").alias("r"))
    # One row for each hour that occurs: few, however many tickets there are.
    lasting = F.sum("n").over(Window.partitionBy("priority").orderBy(F.desc("hours")))
    stays = by_hour.withColumn("stay", 1 - F.col("r") / lasting)
    shares = [F.product(F.when(F.col("hours") <= limit, F.col("stay")).otherwise(1.0)).alias(f"over_{limit}") for limit in limits]
    found = stays.groupBy("priority").agg(F.sum("n").alias("tickets"), F.sum("r").alias("resolved_tickets"), *shares)
    curve = F.array(*[F.struct(F.lit(limit).cast("bigint").alias("limit_hours"), F.col(f"over_{limit}").alias("share")) for limit in limits])
    points = found.select("priority", "tickets", "resolved_tickets", F.explode(curve).alias("point"))
    return points.select("priority", "point.limit_hours", "tickets", "resolved_tickets", F.col("point.share").alias("share_unresolved"))


# Reference SQL (DuckDB): for each hour of each limit, all tickets that lasted as long.
RESOLUTION_TIME_CURVE_SQL = f"""WITH {TICKET_STATES_CTE_SQL},
current_tickets AS (
  SELECT * EXCLUDE (exported_at, export_row_id) FROM ticket_states
  QUALIFY row_number() OVER (PARTITION BY ticket_id ORDER BY exported_at DESC, export_row_id DESC) = 1
),
{STAGING_CTES_SQL.replace('FROM freshdesk_tickets', 'FROM current_tickets')},
seen AS (
  SELECT priority, resolved_at IS NOT NULL AS done, greatest(0, coalesce(resolution_hours,
         CAST(trunc((epoch_us((SELECT max(exported_at) FROM ticket_exports)) - epoch_us(created_at)) / 3600000000.0) AS BIGINT))) AS hours
  FROM stg_tickets_h WHERE resolved_at IS NOT NULL OR status IN ('open', 'pending')
),
stays AS (
  SELECT e.priority, e.hours, 1 - e.r / count(*) AS stay
  FROM (SELECT priority, hours, count(*) AS r FROM seen WHERE done GROUP BY ALL) e
  JOIN seen s ON s.priority = e.priority AND s.hours >= e.hours GROUP BY e.priority, e.hours, e.r
)
SELECT p.priority, CAST(limit_hours AS BIGINT) AS limit_hours, p.tickets, p.resolved_tickets,
       coalesce((SELECT product(stay) FROM stays WHERE stays.priority = p.priority AND hours <= limit_hours), 1.0) AS share_unresolved
FROM (SELECT priority, count(*) AS tickets, count(*) FILTER (WHERE done) AS resolved_tickets FROM seen GROUP BY priority) p,
     unnest([24, 72, 168, 720]) AS l(limit_hours)"""

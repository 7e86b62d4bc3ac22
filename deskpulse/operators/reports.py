"""Analyst reports over the models: rankings, segments, workloads, profiles.

Every report aggregates before it joins: ticket rows are reduced per key with
map-side-combined aggregates, and only the reduced rows meet the directories.
Shares use a scalar subquery for the total instead of a global window or a
cross join, and top-k reports use ``orderBy().limit()``, which Spark plans as a
per-partition top-k merge rather than a full sort.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from deskpulse.functions.metrics import count_where, is_open, is_resolved, rounded_mean
from deskpulse.functions.text import email_domain, trim_lower, trim_ws
from deskpulse.functions.time import utc_day
from deskpulse.operators.identity import INVESTOR, RELATIONSHIP_MANAGER, UNKNOWN
from deskpulse.operators.joins import directory_join
from deskpulse.operators.marts import MODEL_CTES_SQL
from deskpulse.operators.ordering import number_rows
from deskpulse.operators.staging import sql_lower, sql_trim

SLA_BREACH_HOURS = 72


def _total_rows(df: DataFrame):
    """Row count of ``df`` as a scalar-subquery column."""
    return df.select(F.count(F.lit(1))).scalar()


def _ranked(df: DataFrame, order: list, k: int) -> DataFrame:
    """The first ``k`` rows in ``order`` with a 1-based ``rank`` column.

    The limit runs first (a top-k merge), so the numbering window only ever
    sees ``k`` rows.
    """
    top = df.orderBy(*order).limit(k)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("bigint"))


def top_investors(mart: DataFrame, k: int = 20) -> DataFrame:
    """Investors with the most tickets, direct and RM-raised shown apart."""
    ranked = _ranked(
        mart.select("investor_id", "investor_name", "direct_tickets", "rm_raised_tickets", "total_tickets"),
        [F.desc("total_tickets"), F.asc("investor_id")],
        k,
    )
    return ranked.select("rank", "investor_id", "investor_name", "direct_tickets", "rm_raised_tickets", "total_tickets")


SEGMENT_DIMENSIONS = ("kyc_status", "partner_id", "entity_type", "country")


def segment_demand(mart: DataFrame, dimensions: tuple[str, ...] = SEGMENT_DIMENSIONS) -> DataFrame:
    """Investors and tickets per value of each segment dimension, sums kept apart.

    Each mart row is expanded once per dimension and all dimensions are
    aggregated in one shuffle.
    """
    per_dim = F.explode(
        F.array(*[F.struct(F.lit(d).alias("dimension"), F.col(d).cast("string").alias("value")) for d in dimensions])
    )
    return (
        mart.select(per_dim.alias("seg"), "total_tickets", "direct_tickets", "rm_raised_tickets")
        .groupBy(F.col("seg.dimension").alias("dimension"), F.col("seg.value").alias("value"))
        .agg(
            F.count(F.lit(1)).alias("investors"),
            count_where(F.col("total_tickets") > 0).alias("investors_with_tickets"),
            F.sum("direct_tickets").cast("bigint").alias("direct_tickets"),
            F.sum("rm_raised_tickets").cast("bigint").alias("rm_raised_tickets"),
        )
    )


def pressure_calendar(pressure: DataFrame) -> DataFrame:
    """Upcoming closes in date order (null dates last), numbered from 1."""
    order = [F.asc_nulls_last("scheduled_close_date"), F.asc("close_id")]
    upcoming = pressure.where(F.col("close_status") == "upcoming")
    numbered = number_rows(upcoming, order, "calendar_position")
    return numbered.select(
        "calendar_position",
        "close_id",
        "fund_name",
        "partner_id",
        "scheduled_close_date",
        "tickets_in_28d_pre_close",
        "pre_close_pressure_rating",
    )


def live_workload(resolved: DataFrame) -> DataFrame:
    """Every open or pending ticket row with who raised it."""
    return resolved.where(is_open("status")).select(
        "ticket_id",
        "requester_type",
        "matched_investor_id",
        "matched_relationship_manager_id",
        "status",
        "priority",
        "created_at",
    )


def _rm_ticket_stats(resolved: DataFrame) -> DataFrame:
    return (
        resolved.where(F.col("requester_type") == RELATIONSHIP_MANAGER)
        .groupBy(F.col("matched_relationship_manager_id").alias("rm_id"))
        .agg(
            F.count(F.lit(1)).alias("tickets_raised"),
            count_where(is_open("status")).alias("open_tickets"),
            F.sum("resolution_hours").cast("bigint").alias("hours_sum"),
            F.count("resolution_hours").alias("hours_n"),
        )
    )


def _investors_per_rm(enriched: DataFrame) -> DataFrame:
    return (
        enriched.where(F.col("relationship_manager_id").isNotNull())
        .groupBy(F.col("relationship_manager_id").alias("rm_id"))
        .agg(F.count(F.lit(1)).alias("investors_managed"))
    )


def rm_workload(resolved: DataFrame, enriched: DataFrame, stg_rms: DataFrame) -> DataFrame:
    """Per RM: tickets raised and enriched investors managed (independent counts)."""
    joined = (
        stg_rms.select("rm_id", "full_name")
        .join(_rm_ticket_stats(resolved), "rm_id", "left")
        .join(_investors_per_rm(enriched), "rm_id", "left")
    )
    return joined.select(
        "rm_id",
        "full_name",
        F.coalesce("tickets_raised", F.lit(0)).cast("bigint").alias("tickets_raised"),
        F.coalesce("investors_managed", F.lit(0)).cast("bigint").alias("investors_managed"),
    )


def rm_support_mart(resolved: DataFrame, enriched: DataFrame, stg_rms: DataFrame) -> DataFrame:
    """RM mart: tickets raised, investors managed, open tickets, mean resolution hours (2 dp)."""
    joined = (
        stg_rms.select("rm_id", "full_name", "partner_id")
        .join(_rm_ticket_stats(resolved), "rm_id", "left")
        .join(_investors_per_rm(enriched), "rm_id", "left")
    )
    return joined.select(
        "rm_id",
        "full_name",
        "partner_id",
        F.coalesce("tickets_raised", F.lit(0)).cast("bigint").alias("tickets_raised"),
        F.coalesce("investors_managed", F.lit(0)).cast("bigint").alias("investors_managed"),
        F.coalesce("open_tickets", F.lit(0)).cast("bigint").alias("open_tickets"),
        rounded_mean("hours_sum", "hours_n").alias("avg_resolution_hours"),
    )


def requester_summary(resolved: DataFrame) -> DataFrame:
    """Per requester type: tickets, distinct requesters, tickets each and share of all rows."""
    total = _total_rows(resolved)
    return (
        resolved.groupBy("requester_type")
        .agg(F.count(F.lit(1)).alias("tickets"), F.count_distinct("requester_email").alias("requesters"))
        .select(
            "requester_type",
            "tickets",
            "requesters",
            F.when(F.col("requesters") > 0, F.col("tickets") / F.col("requesters")).alias("tickets_per_requester"),
            (F.col("tickets") / total).alias("share"),
        )
    )


def top_requesters(resolved: DataFrame, k: int = 10) -> DataFrame:
    """Requester emails with the most ticket rows, with their resolved type."""
    counts = (
        resolved.where(F.col("requester_email").isNotNull())
        .groupBy("requester_email", "requester_type")
        .agg(F.count(F.lit(1)).alias("tickets"))
    )
    ranked = _ranked(counts, [F.desc("tickets"), F.asc("requester_email"), F.asc("requester_type")], k)
    return ranked.select("rank", "requester_email", "requester_type", "tickets")


def null_profile(stg_tickets: DataFrame, enriched: DataFrame) -> DataFrame:
    """Null rates of the partner label, the resolution time and the investor's RM."""

    def profile(df: DataFrame, relation: str, column: str) -> DataFrame:
        return df.agg(
            F.count(F.lit(1)).alias("rows"), count_where(F.col(column).isNull()).alias("null_rows")
        ).select(
            F.lit(relation).alias("relation"),
            F.lit(column).alias("column_name"),
            "rows",
            "null_rows",
            F.when(F.col("rows") > 0, F.col("null_rows") / F.col("rows")).alias("null_rate"),
        )

    tickets = stg_tickets.agg(
        F.count(F.lit(1)).alias("rows"),
        count_where(F.col("partner_label").isNull()).alias("label_nulls"),
        count_where(F.col("resolved_at").isNull()).alias("resolved_nulls"),
    )
    per_column = F.explode(
        F.array(
            F.struct(F.lit("partner_label").alias("column_name"), F.col("label_nulls").alias("null_rows")),
            F.struct(F.lit("resolved_at").alias("column_name"), F.col("resolved_nulls").alias("null_rows")),
        )
    )
    ticket_rows = tickets.select("rows", per_column.alias("c")).select(
        F.lit("stg_tickets").alias("relation"),
        "c.column_name",
        "rows",
        "c.null_rows",
        F.when(F.col("rows") > 0, F.col("c.null_rows") / F.col("rows")).alias("null_rate"),
    )
    return ticket_rows.unionByName(profile(enriched, "investors_enriched", "relationship_manager_id"))


def kyc_distribution(stg_entities: DataFrame) -> DataFrame:
    """Entities per KYC status as stored, with their share of all entities."""
    total = _total_rows(stg_entities)
    return (
        stg_entities.groupBy("kyc_status")
        .agg(F.count(F.lit(1)).alias("entities"))
        .select("kyc_status", "entities", (F.col("entities") / total).alias("share"))
    )


def partner_label_variants(stg_tickets: DataFrame) -> DataFrame:
    """Each raw partner label with its trimmed lower-case form and ticket rows."""
    return (
        stg_tickets.where(F.col("partner_label").isNotNull())
        .groupBy("partner_label")
        .agg(F.count(F.lit(1)).alias("tickets"))
        .select(trim_lower("partner_label").alias("normalised_label"), "partner_label", "tickets")
    )


def tag_ticket_counts(stg_tickets: DataFrame) -> DataFrame:
    """Ticket rows per tag: split at commas, trimmed, empties dropped, once per row, case kept."""
    pieces = F.transform(F.split(F.col("tags"), ","), lambda t: trim_ws(t))
    tags = F.array_distinct(F.filter(pieces, lambda t: t != F.lit("")))
    return (
        stg_tickets.where(F.col("tags").isNotNull())
        .select(F.explode(tags).alias("tag"))
        .groupBy("tag")
        .agg(F.count(F.lit(1)).alias("tickets"))
    )


def partner_support_summary(resolved: DataFrame, stg_entities: DataFrame, stg_rms: DataFrame) -> DataFrame:
    """Tickets, open and resolved counts and mean hours per requester's partner.

    Ticket rows are first reduced per (type, entity, RM); only those rows meet
    the entity and RM directories, so no hot sender reaches a join.
    """
    reduced = resolved.groupBy(
        "requester_type",
        F.when(F.col("requester_type") == INVESTOR, F.col("matched_entity_id")).alias("entity_key"),
        F.when(F.col("requester_type") == RELATIONSHIP_MANAGER, F.col("matched_relationship_manager_id")).alias(
            "rm_key"
        ),
    ).agg(
        F.count(F.lit(1)).alias("tickets"),
        count_where(is_open("status")).alias("open_tickets"),
        count_where(is_resolved("status")).alias("resolved_tickets"),
        F.sum("resolution_hours").cast("bigint").alias("hours_sum"),
        F.count("resolution_hours").alias("hours_n"),
    )
    entities = stg_entities.select(F.col("entity_id"), F.col("partner_id").alias("entity_partner"))
    rms = stg_rms.select(F.col("rm_id"), F.col("partner_id").alias("rm_partner"))
    with_partner = (
        reduced.join(entities, reduced["entity_key"] == entities["entity_id"], "left")
        .join(rms, reduced["rm_key"] == rms["rm_id"], "left")
        .withColumn(
            "partner_id",
            F.when(F.col("requester_type") == INVESTOR, F.col("entity_partner"))
            .when(F.col("requester_type") == RELATIONSHIP_MANAGER, F.col("rm_partner")),
        )
    )
    return (
        with_partner.groupBy("partner_id")
        .agg(
            F.sum("tickets").cast("bigint").alias("tickets"),
            F.sum("open_tickets").cast("bigint").alias("open_tickets"),
            F.sum("resolved_tickets").cast("bigint").alias("resolved_tickets"),
            F.sum("hours_sum").alias("hours_sum"),
            F.sum("hours_n").alias("hours_n"),
        )
        .select(
            "partner_id",
            "tickets",
            "open_tickets",
            "resolved_tickets",
            F.when(F.col("hours_n") > 0, F.col("hours_sum") / F.col("hours_n")).alias("avg_resolution_hours"),
        )
    )


def _calendar(stg_tickets: DataFrame, step_days: int, start) -> DataFrame:
    """Every day (or week start) from the first to the last ticket's, as ``day``."""
    bounds = stg_tickets.agg(F.min(start).alias("lo"), F.max(start).alias("hi"))
    return bounds.where(F.col("lo").isNotNull()).select(
        F.explode(F.sequence("lo", "hi", F.expr(f"INTERVAL {step_days} DAYS"))).alias("day")
    )


def daily_ticket_volume(stg_tickets: DataFrame, stg_closes: DataFrame) -> DataFrame:
    """Tickets per UTC day over the whole ticket span, zero days included, beside closes per day."""
    days = _calendar(stg_tickets, 1, utc_day("created_at"))
    tickets = stg_tickets.groupBy(utc_day("created_at").alias("day")).agg(
        F.count(F.lit(1)).alias("tickets"),
        count_where(F.col("priority") == "urgent").alias("urgent_tickets"),
        count_where(F.col("partner_label").isNotNull()).alias("labelled_tickets"),
    )
    closes = (
        stg_closes.where(F.col("scheduled_close_date").isNotNull())
        .groupBy(F.col("scheduled_close_date").alias("day"))
        .agg(F.count(F.lit(1)).alias("closes_scheduled"))
    )
    joined = days.join(tickets, "day", "left").join(closes, "day", "left")
    return joined.select(
        "day",
        *[
            F.coalesce(c, F.lit(0)).cast("bigint").alias(c)
            for c in ("tickets", "urgent_tickets", "labelled_tickets", "closes_scheduled")
        ],
    )


def _week_start(d) -> F.Column:
    return F.to_date(F.date_trunc("week", d))


def weekly_volume_vs_closes(stg_tickets: DataFrame, stg_closes: DataFrame) -> DataFrame:
    """Tickets per Monday-start week beside closes in the same and the following week."""
    weeks = _calendar(stg_tickets, 7, _week_start(utc_day("created_at"))).withColumnRenamed("day", "week_start")
    tickets = stg_tickets.groupBy(_week_start(utc_day("created_at")).alias("week_start")).agg(
        F.count(F.lit(1)).alias("tickets")
    )
    closes = (
        stg_closes.where(F.col("scheduled_close_date").isNotNull())
        .groupBy(_week_start("scheduled_close_date").alias("close_week"))
        .agg(F.count(F.lit(1)).alias("closes"))
    )
    this_week = closes.select(F.col("close_week").alias("week_start"), F.col("closes").alias("closes_this_week"))
    next_week = closes.select(
        F.date_sub("close_week", 7).alias("week_start"), F.col("closes").alias("closes_next_week")
    )
    joined = weeks.join(tickets, "week_start", "left").join(this_week, "week_start", "left")
    joined = joined.join(next_week, "week_start", "left")
    return joined.select(
        "week_start",
        *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("tickets", "closes_this_week", "closes_next_week")],
    )


def resolution_sla_breaches(resolved: DataFrame, limit_hours: int = SLA_BREACH_HOURS) -> DataFrame:
    """Ticket rows whose whole resolution hours exceed the limit (72 by default)."""
    return resolved.where(F.col("resolution_hours") > limit_hours).select(
        "ticket_id", "requester_type", "matched_investor_id", "priority", "status", "created_at", "resolution_hours"
    )


def kyc_ticket_demand(resolved: DataFrame, stg_entities: DataFrame) -> DataFrame:
    """Direct investor tickets by the KYC status of the matched entity.

    Reduced per (investor, entity) first; an investor id maps to one entity,
    so the number of such rows per status is the distinct investor count.
    """
    per_investor = (
        resolved.where(F.col("requester_type") == INVESTOR)
        .groupBy("matched_investor_id", "matched_entity_id")
        .agg(F.count(F.lit(1)).alias("tickets"), count_where(is_open("status")).alias("open_tickets"))
    )
    entities = stg_entities.select("entity_id", "kyc_status")
    joined = per_investor.join(entities, per_investor["matched_entity_id"] == entities["entity_id"], "left")
    return (
        joined.groupBy("kyc_status")
        .agg(
            F.sum("tickets").cast("bigint").alias("tickets"),
            F.count_distinct("matched_investor_id").alias("investors"),
            F.sum("open_tickets").cast("bigint").alias("open_tickets"),
        )
        .select(
            "kyc_status",
            "tickets",
            "investors",
            "open_tickets",
            F.when(F.col("investors") > 0, F.col("tickets") / F.col("investors")).alias("tickets_per_investor"),
        )
    )


def unknown_requester_domains(resolved: DataFrame, stg_investors: DataFrame, stg_rms: DataFrame) -> DataFrame:
    """Unattributed ticket rows per email domain, flagged when a known directory shares the domain."""
    per_domain = (
        resolved.where(F.col("requester_type") == UNKNOWN)
        .groupBy(email_domain("requester_email").alias("domain"))
        .agg(F.count(F.lit(1)).alias("tickets"), F.count_distinct("requester_email").alias("requesters"))
    )
    known = (
        stg_investors.select(email_domain("email").alias("known"))
        .unionByName(stg_rms.select(email_domain("email").alias("known")))
        .where(F.col("known").isNotNull())
        .distinct()
    )
    joined = per_domain.join(known, per_domain["domain"] == known["known"], "left")
    return joined.select("domain", "tickets", "requesters", F.col("known").isNotNull().alias("known_domain"))



def ticket_arrival_heatmap(stg_tickets: DataFrame) -> DataFrame:
    """Tickets per UTC weekday (1 = Monday) and hour, with urgent ones apart, for desk staffing."""
    micros = F.unix_micros("created_at")
    hour = F.pmod(F.floor(micros / 3_600_000_000), F.lit(24)).cast("int")
    weekday = (F.pmod(F.floor(micros / 86_400_000_000) + 3, F.lit(7)) + 1).cast("int")  # 1970-01-01 was a Thursday
    return (
        stg_tickets.where(F.col("created_at").isNotNull())
        .groupBy(weekday.alias("weekday"), hour.alias("hour"))
        .agg(F.count(F.lit(1)).alias("tickets"), count_where(F.col("priority") == "urgent").alias("urgent_tickets"))
    )


ESCALATION_SIGMAS = 2.0


def rm_escalation_queue(resolved: DataFrame, sigmas: float = ESCALATION_SIGMAS) -> DataFrame:
    """Open tickets of RMs whose open load or mean resolution time is far above their peers.

    Per RM with tickets: open tickets and mean resolution hours. An RM is
    flagged when either exceeds the mean over RMs by ``sigmas`` standard
    deviations; the peer statistics are one scalar subquery over the per-RM
    rows. Every open or pending ticket of a flagged RM is listed with why.
    """
    stats = _rm_ticket_stats(resolved).withColumn(
        "avg_hours", F.when(F.col("hours_n") > 0, F.col("hours_sum") / F.col("hours_n"))
    )
    peers = stats.select(
        F.struct(
            (F.avg("open_tickets") + F.lit(sigmas) * F.coalesce(F.stddev_pop("open_tickets"), F.lit(0.0))).alias("open_limit"),
            (F.avg("avg_hours") + F.lit(sigmas) * F.coalesce(F.stddev_pop("avg_hours"), F.lit(0.0))).alias("hours_limit"),
        )
    ).scalar()
    over_open = F.col("open_tickets") > peers.getField("open_limit")
    over_hours = F.col("avg_hours") > peers.getField("hours_limit")
    flagged = stats.where(over_open | over_hours).select(
        "rm_id",
        F.concat_ws(
            ", ",
            F.when(over_open, F.lit("open tickets far above peers")),
            F.when(over_hours, F.lit("resolution far slower than peers")),
        ).alias("reason"),
        F.col("open_tickets").alias("rm_open_tickets"),
        F.round("avg_hours", 2).alias("rm_avg_resolution_hours"),
    )
    open_rm_tickets = resolved.where(
        (F.col("requester_type") == RELATIONSHIP_MANAGER) & is_open("status")
    ).select(F.col("matched_relationship_manager_id").alias("rm_id"), "ticket_id", "status", "priority", "created_at")
    # Flagged RMs are the busiest senders by construction: join them skew-safely.
    flagged = flagged.withColumnRenamed("rm_id", "flagged_rm_id")
    joined = directory_join(open_rm_tickets, flagged, "rm_id", "flagged_rm_id", "inner", ["ticket_id", "created_at"])
    return joined.select(
        "rm_id", "reason", "rm_open_tickets", "rm_avg_resolution_hours", "ticket_id", "status", "priority", "created_at"
    )


# --- reference SQL (DuckDB), plain forms over the model CTEs ------------------------


def _with(body: str) -> str:
    return f"WITH {MODEL_CTES_SQL} {body}"


_MEAN_2DP_SQL = (
    "CASE WHEN count({h}) > 0 THEN sign(sum({h})) * ((200 * abs(CAST(sum({h}) AS BIGINT)) + count({h}))"
    " // (2 * count({h}))) / 100.0 END"
)

TOP_INVESTORS_SQL = _with("""
SELECT CAST(row_number() OVER (ORDER BY total_tickets DESC, investor_id) AS BIGINT) AS rank,
       investor_id, investor_name, direct_tickets, rm_raised_tickets, total_tickets
FROM investor_support_activity ORDER BY rank LIMIT 20""")

SEGMENT_DEMAND_SQL = _with(
    "\nUNION ALL\n".join(
        f"""SELECT '{d}' AS dimension, CAST({d} AS VARCHAR) AS value, count(*) AS investors,
       count(*) FILTER (WHERE total_tickets > 0) AS investors_with_tickets,
       CAST(sum(direct_tickets) AS BIGINT) AS direct_tickets, CAST(sum(rm_raised_tickets) AS BIGINT) AS rm_raised_tickets
FROM investor_support_activity GROUP BY {d}"""
        for d in SEGMENT_DIMENSIONS
    )
)

PRESSURE_CALENDAR_SQL = _with("""
SELECT CAST(row_number() OVER (ORDER BY scheduled_close_date NULLS LAST, close_id) AS BIGINT) AS calendar_position,
       close_id, fund_name, partner_id, scheduled_close_date, tickets_in_28d_pre_close, pre_close_pressure_rating
FROM fund_close_pressure WHERE close_status = 'upcoming'""")

LIVE_WORKLOAD_SQL = _with("""
SELECT ticket_id, requester_type, matched_investor_id, matched_relationship_manager_id, status, priority, created_at
FROM tickets_resolved WHERE status IN ('open', 'pending')""")

RESOLUTION_SLA_BREACHES_SQL = _with("""
SELECT ticket_id, requester_type, matched_investor_id, priority, status, created_at, resolution_hours
FROM tickets_resolved WHERE resolution_hours > 72""")

_RM_STATS_SQL = f"""
rm_stats AS (
  SELECT matched_relationship_manager_id AS rm_id, count(*) AS tickets_raised,
         count(*) FILTER (WHERE status IN ('open', 'pending')) AS open_tickets,
         {_MEAN_2DP_SQL.format(h="resolution_hours")} AS avg_resolution_hours
  FROM tickets_resolved WHERE requester_type = 'relationship_manager' GROUP BY matched_relationship_manager_id
),
rm_investors AS (
  SELECT relationship_manager_id AS rm_id, count(*) AS investors_managed
  FROM investors_enriched WHERE relationship_manager_id IS NOT NULL GROUP BY relationship_manager_id
)"""

RM_WORKLOAD_SQL = f"""WITH {MODEL_CTES_SQL}, {_RM_STATS_SQL}
SELECT r.rm_id, r.full_name, coalesce(s.tickets_raised, 0) AS tickets_raised,
       coalesce(i.investors_managed, 0) AS investors_managed
FROM stg_relationship_managers r LEFT JOIN rm_stats s ON r.rm_id = s.rm_id LEFT JOIN rm_investors i ON r.rm_id = i.rm_id"""

RM_SUPPORT_MART_SQL = f"""WITH {MODEL_CTES_SQL}, {_RM_STATS_SQL}
SELECT r.rm_id, r.full_name, r.partner_id, coalesce(s.tickets_raised, 0) AS tickets_raised,
       coalesce(i.investors_managed, 0) AS investors_managed, coalesce(s.open_tickets, 0) AS open_tickets,
       s.avg_resolution_hours
FROM stg_relationship_managers r LEFT JOIN rm_stats s ON r.rm_id = s.rm_id LEFT JOIN rm_investors i ON r.rm_id = i.rm_id"""

REQUESTER_SUMMARY_SQL = _with("""
SELECT requester_type, count(*) AS tickets, count(DISTINCT requester_email) AS requesters,
       CASE WHEN count(DISTINCT requester_email) > 0 THEN count(*) / count(DISTINCT requester_email) END
         AS tickets_per_requester,
       count(*) / (SELECT count(*) FROM tickets_resolved) AS share
FROM tickets_resolved GROUP BY requester_type""")

TOP_REQUESTERS_SQL = _with("""
SELECT CAST(row_number() OVER (ORDER BY tickets DESC, requester_email, requester_type) AS BIGINT) AS rank,
       requester_email, requester_type, tickets
FROM (SELECT requester_email, requester_type, count(*) AS tickets FROM tickets_resolved
      WHERE requester_email IS NOT NULL GROUP BY requester_email, requester_type)
ORDER BY rank LIMIT 10""")

NULL_PROFILE_SQL = _with("""
SELECT 'stg_tickets' AS relation, 'partner_label' AS column_name, count(*) AS rows,
       count(*) FILTER (WHERE partner_label IS NULL) AS null_rows,
       CASE WHEN count(*) > 0 THEN count(*) FILTER (WHERE partner_label IS NULL) / count(*) END AS null_rate
FROM stg_tickets
UNION ALL
SELECT 'stg_tickets', 'resolved_at', count(*), count(*) FILTER (WHERE resolved_at IS NULL),
       CASE WHEN count(*) > 0 THEN count(*) FILTER (WHERE resolved_at IS NULL) / count(*) END
FROM stg_tickets
UNION ALL
SELECT 'investors_enriched', 'relationship_manager_id', count(*), count(*) FILTER (WHERE relationship_manager_id IS NULL),
       CASE WHEN count(*) > 0 THEN count(*) FILTER (WHERE relationship_manager_id IS NULL) / count(*) END
FROM investors_enriched""")

KYC_DISTRIBUTION_SQL = _with("""
SELECT kyc_status, count(*) AS entities, count(*) / (SELECT count(*) FROM stg_entities) AS share
FROM stg_entities GROUP BY kyc_status""")

PARTNER_LABEL_VARIANTS_SQL = _with(f"""
SELECT {sql_lower(sql_trim('partner_label'))} AS normalised_label, partner_label, count(*) AS tickets
FROM stg_tickets WHERE partner_label IS NOT NULL GROUP BY partner_label""")

TAG_TICKET_COUNTS_SQL = _with(f"""
, pieces AS (
  SELECT row_number() OVER () AS rid, unnest(string_split(tags, ',')) AS piece FROM stg_tickets WHERE tags IS NOT NULL
)
SELECT tag, count(*) AS tickets
FROM (SELECT DISTINCT rid, {sql_trim('piece')} AS tag FROM pieces)
WHERE tag <> '' GROUP BY tag""")

PARTNER_SUPPORT_SUMMARY_SQL = _with("""
SELECT partner_id, count(*) AS tickets,
       count(*) FILTER (WHERE status IN ('open', 'pending')) AS open_tickets,
       count(*) FILTER (WHERE status IN ('resolved', 'closed')) AS resolved_tickets,
       avg(resolution_hours) AS avg_resolution_hours
FROM (
  SELECT t.status, t.resolution_hours,
         CASE WHEN t.requester_type = 'investor' THEN e.partner_id
              WHEN t.requester_type = 'relationship_manager' THEN r.partner_id END AS partner_id
  FROM tickets_resolved t
  LEFT JOIN stg_entities e ON t.requester_type = 'investor' AND e.entity_id = t.matched_entity_id
  LEFT JOIN stg_relationship_managers r
    ON t.requester_type = 'relationship_manager' AND r.rm_id = t.matched_relationship_manager_id
) GROUP BY partner_id""")

DAILY_TICKET_VOLUME_SQL = _with("""
, days AS (
  SELECT CAST(unnest(generate_series(min(CAST(created_at AS DATE)), max(CAST(created_at AS DATE)), INTERVAL 1 DAY))
              AS DATE) AS day
  FROM stg_tickets
)
SELECT d.day,
       (SELECT count(*) FROM stg_tickets t WHERE CAST(t.created_at AS DATE) = d.day) AS tickets,
       (SELECT count(*) FROM stg_tickets t WHERE CAST(t.created_at AS DATE) = d.day AND t.priority = 'urgent')
         AS urgent_tickets,
       (SELECT count(*) FROM stg_tickets t WHERE CAST(t.created_at AS DATE) = d.day AND t.partner_label IS NOT NULL)
         AS labelled_tickets,
       (SELECT count(*) FROM stg_fund_closes c WHERE c.scheduled_close_date = d.day) AS closes_scheduled
FROM days d""")

WEEKLY_VOLUME_VS_CLOSES_SQL = _with("""
, weeks AS (
  SELECT CAST(unnest(generate_series(min(date_trunc('week', created_at)), max(date_trunc('week', created_at)),
                                     INTERVAL 7 DAY)) AS DATE) AS week_start
  FROM stg_tickets
)
SELECT w.week_start,
       (SELECT count(*) FROM stg_tickets t WHERE CAST(date_trunc('week', t.created_at) AS DATE) = w.week_start)
         AS tickets,
       (SELECT count(*) FROM stg_fund_closes c
         WHERE CAST(date_trunc('week', c.scheduled_close_date) AS DATE) = w.week_start) AS closes_this_week,
       (SELECT count(*) FROM stg_fund_closes c
         WHERE CAST(date_trunc('week', c.scheduled_close_date) AS DATE) = w.week_start + 7) AS closes_next_week
FROM weeks w""")

KYC_TICKET_DEMAND_SQL = _with("""
SELECT e.kyc_status, count(*) AS tickets, count(DISTINCT t.matched_investor_id) AS investors,
       count(*) FILTER (WHERE t.status IN ('open', 'pending')) AS open_tickets,
       count(*) / count(DISTINCT t.matched_investor_id) AS tickets_per_investor
FROM tickets_resolved t LEFT JOIN stg_entities e ON e.entity_id = t.matched_entity_id
WHERE t.requester_type = 'investor' GROUP BY e.kyc_status""")

UNKNOWN_REQUESTER_DOMAINS_SQL = _with("""
, known AS (
  SELECT DISTINCT regexp_extract(email, '@([^@]*)$', 1) AS d FROM stg_investors WHERE contains(email, '@')
  UNION
  SELECT DISTINCT regexp_extract(email, '@([^@]*)$', 1) FROM stg_relationship_managers WHERE contains(email, '@')
)
SELECT domain, count(*) AS tickets, count(DISTINCT requester_email) AS requesters,
       coalesce(domain IN (SELECT d FROM known), false) AS known_domain
FROM (
  SELECT requester_email,
         CASE WHEN contains(requester_email, '@') THEN regexp_extract(requester_email, '@([^@]*)$', 1) END AS domain
  FROM tickets_resolved WHERE requester_type = 'unknown'
) GROUP BY domain""")

TICKET_ARRIVAL_HEATMAP_SQL = _with("""
SELECT CAST(isodow(created_at) AS INTEGER) AS weekday, CAST(hour(created_at) AS INTEGER) AS hour, count(*) AS tickets,
       count(*) FILTER (WHERE priority = 'urgent') AS urgent_tickets
FROM stg_tickets WHERE created_at IS NOT NULL GROUP BY 1, 2""")

RM_ESCALATION_QUEUE_SQL = _with("""
, rm AS (
  SELECT matched_relationship_manager_id AS rm_id,
         count(*) FILTER (WHERE status IN ('open', 'pending')) AS open_tickets,
         avg(resolution_hours) AS avg_hours
  FROM tickets_resolved WHERE requester_type = 'relationship_manager' GROUP BY matched_relationship_manager_id
),
lim AS (
  SELECT avg(open_tickets) + 2.0 * coalesce(stddev_pop(open_tickets), 0) AS open_limit,
         avg(avg_hours) + 2.0 * coalesce(stddev_pop(avg_hours), 0) AS hours_limit
  FROM rm
),
flagged AS (
  SELECT rm.rm_id,
         concat_ws(', ',
                   CASE WHEN rm.open_tickets > (SELECT open_limit FROM lim) THEN 'open tickets far above peers' END,
                   CASE WHEN rm.avg_hours > (SELECT hours_limit FROM lim) THEN 'resolution far slower than peers' END)
           AS reason,
         rm.open_tickets AS rm_open_tickets, round(rm.avg_hours, 2) AS rm_avg_resolution_hours
  FROM rm
  WHERE rm.open_tickets > (SELECT open_limit FROM lim) OR rm.avg_hours > (SELECT hours_limit FROM lim)
)
SELECT f.rm_id, f.reason, f.rm_open_tickets, f.rm_avg_resolution_hours, t.ticket_id, t.status, t.priority, t.created_at
FROM tickets_resolved t JOIN flagged f ON t.matched_relationship_manager_id = f.rm_id
WHERE t.requester_type = 'relationship_manager' AND t.status IN ('open', 'pending')""")

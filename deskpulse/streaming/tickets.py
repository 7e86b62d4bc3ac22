"""Structured Streaming jobs over a stream of raw ticket files.

Tickets arrive as files in a folder, in any order and any split; the
directories (investors, RMs, closes) are static. Every job keeps its progress
in a checkpoint folder, so a restart neither loses nor repeats a row:

* resolved rows go to a Parquet file sink, which commits each micro-batch
  exactly once through its own metadata log;
* aggregates over a bounded key space (days, requester type x priority) run in
  complete mode and each micro-batch atomically replaces a result table, which
  is idempotent when a batch is replayed;
* the unbounded per-ticket-id count runs in update mode and appends each
  batch's changed keys with the batch id; readers take the newest row per key,
  which makes a replayed batch harmless.

No watermark is set on the day counts: a late ticket still counts in its own
day, and the state holds one row per calendar day, which the calendar bounds.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deskpulse.functions.metrics import count_where, is_open, pressure_rating
from deskpulse.functions.text import trim_lower
from deskpulse.functions.time import utc_day
from deskpulse.operators.identity import tickets_resolved
from deskpulse.operators.joins import DIRECTORY_BROADCAST_MAX_ROWS, hot_keys, partition_share, row_count_at_most
from deskpulse.operators.marts import CLOSE_COLUMNS, DATE_BROADCAST_MAX_ROWS, PRE_CLOSE_WINDOW_DAYS
from deskpulse.operators.staging import stg_tickets
from deskpulse.sources.schemas import RAW_SCHEMAS, TICKETS
from deskpulse.sources.tables import conform
from deskpulse.sources.warehouse import Warehouse

STREAM_NAMESPACE = "streams"
EPOCH = "batch_id"
FILES_PER_BATCH = 1000


def ticket_stream(spark: SparkSession, incoming: str, files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    """Raw ticket rows from Parquet files arriving in ``incoming``, at most ``files_per_batch`` at a time."""
    raw = (
        spark.readStream.schema(RAW_SCHEMAS[TICKETS])
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(incoming)
    )
    return conform(raw, TICKETS)


def busy_senders(spark: SparkSession, incoming: str) -> list[str]:
    """Addresses that sent a large share of the tickets that have arrived in ``incoming`` so far; empty before the first."""
    tickets = spark.read.schema(RAW_SCHEMAS[TICKETS]).parquet(incoming)
    share = partition_share(int(spark.conf.get("spark.sql.shuffle.partitions")))
    return hot_keys(tickets.select(trim_lower("requester_email").alias("sender")), "sender", share)


def resolve_stream(
    raw_tickets: DataFrame,
    stg_investors: DataFrame,
    stg_rms: DataFrame,
    incoming: str | None = None,
    max_broadcast_rows: int = DIRECTORY_BROADCAST_MAX_ROWS,
) -> DataFrame:
    """Stage each arriving ticket and resolve its requester against the static directories.

    Directories of more than ``max_broadcast_rows`` emails are joined by shuffle. A
    stream can't be searched for busy senders, so they are taken from the files that
    have arrived in ``incoming`` when it starts, and their tickets are spread over many
    tasks; a restart takes in senders that became busy since.
    """
    emails = stg_investors.select("email").unionByName(stg_rms.select("email"))
    fits = row_count_at_most(emails, max_broadcast_rows)
    hot = [] if incoming is None or fits else busy_senders(raw_tickets.sparkSession, incoming)
    return tickets_resolved(
        stg_tickets(raw_tickets),
        stg_investors,
        stg_rms,
        hot_emails=hot,
        max_broadcast_rows=max_broadcast_rows,
        directory_fits=fits or None,  # the directory has no more rows than there are emails, but may have fewer
    )


def _run(writer, checkpoint: str) -> None:
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def _replace_each_batch(
    warehouse: Warehouse, table: str, transform: Callable[[DataFrame], DataFrame] | None = None
) -> Callable[[DataFrame, int], None]:
    def handle(batch: DataFrame, batch_id: int) -> None:
        warehouse.replace_table(transform(batch) if transform else batch, STREAM_NAMESPACE, table)

    return handle


def stream_tickets_resolved(resolved_stream: DataFrame, sink: str, checkpoint: str) -> DataFrame:
    """Append resolved rows to a Parquet sink until the arrived files are consumed; returns the sink."""
    _run(resolved_stream.writeStream.format("parquet").outputMode("append").option("path", sink), checkpoint)
    return resolved_stream.sparkSession.read.parquet(sink)


def stream_live_workload(resolved_stream: DataFrame, warehouse: Warehouse, checkpoint: str) -> DataFrame:
    """Running open and pending ticket counts per requester type and priority."""
    counts = (
        resolved_stream.where(is_open("status"))
        .groupBy("requester_type", "priority")
        .agg(F.count(F.lit(1)).alias("open_tickets"))
    )
    _run(counts.writeStream.outputMode("complete").foreachBatch(_replace_each_batch(warehouse, "live_workload")), checkpoint)
    return warehouse.table(STREAM_NAMESPACE, "live_workload")


def stream_daily_ticket_volume(staged_stream: DataFrame, warehouse: Warehouse, checkpoint: str) -> DataFrame:
    """Tickets and urgent tickets per UTC creation day; late rows count in their own day."""
    counts = staged_stream.groupBy(utc_day("created_at").alias("day")).agg(
        F.count(F.lit(1)).alias("tickets"), count_where(F.col("priority") == "urgent").alias("urgent_tickets")
    )
    _run(
        counts.writeStream.outputMode("complete").foreachBatch(_replace_each_batch(warehouse, "daily_ticket_volume")),
        checkpoint,
    )
    return warehouse.table(STREAM_NAMESPACE, "daily_ticket_volume")


def pre_close_counts_from_days(day_counts: DataFrame, stg_closes: DataFrame, window_days: int) -> DataFrame:
    """Per close: sums of labelled day counts over the window days before its date, and its rating."""
    dates = (
        stg_closes.where(F.col("scheduled_close_date").isNotNull())
        .select(F.col("scheduled_close_date").alias("close_date"))
        .distinct()
    )
    days = dates.select("close_date", F.explode(F.sequence(F.lit(1), F.lit(window_days))).alias("offset")).select(
        "close_date", F.date_sub("close_date", F.col("offset")).alias("day")
    )
    per_date = days.join(day_counts, "day", "inner").groupBy("close_date").agg(
        F.sum("n_all").alias("n_all"), F.sum("n_urgent").alias("n_urgent")
    )
    closes = stg_closes.select(*CLOSE_COLUMNS)
    per_date = F.broadcast(per_date) if row_count_at_most(dates, DATE_BROADCAST_MAX_ROWS) else per_date
    joined = closes.join(per_date, closes["scheduled_close_date"] == per_date["close_date"], "left")
    w = window_days
    return joined.select(
        "close_id",
        F.coalesce("n_all", F.lit(0)).cast("bigint").alias(f"tickets_in_{w}d_pre_close"),
        F.coalesce("n_urgent", F.lit(0)).cast("bigint").alias(f"urgent_tickets_in_{w}d_pre_close"),
        pressure_rating("close_status", F.coalesce("n_all", F.lit(0))).alias("pre_close_pressure_rating"),
    )


def stream_pre_close_counts(
    resolved_stream: DataFrame,
    stg_closes: DataFrame,
    warehouse: Warehouse,
    checkpoint: str,
    window_days: int = PRE_CLOSE_WINDOW_DAYS,
) -> DataFrame:
    """Each close's pre-close counts and rating, refreshed after every micro-batch.

    The stream keeps labelled ticket counts per UTC day (state bounded by the
    calendar); each batch recomputes the per-close table from those day counts
    and the static closes, and swaps it in atomically.
    """
    day_counts = (
        resolved_stream.where(F.col("partner_label").isNotNull())
        .groupBy(utc_day("created_at").alias("day"))
        .agg(F.count(F.lit(1)).alias("n_all"), count_where(F.col("priority") == "urgent").alias("n_urgent"))
    )
    handle = _replace_each_batch(
        warehouse, "pre_close_counts", lambda days: pre_close_counts_from_days(days, stg_closes, window_days)
    )
    _run(day_counts.writeStream.outputMode("complete").foreachBatch(handle), checkpoint)
    return warehouse.table(STREAM_NAMESPACE, "pre_close_counts")


def stream_duplicate_tickets(raw_stream: DataFrame, changelog: str, checkpoint: str) -> DataFrame:
    """Ticket ids that arrived on two or more rows, with how many rows arrived.

    The count per id lives in the streaming state; each batch appends only the
    ids whose count changed, tagged with the batch id.
    """
    counts = (
        raw_stream.where(F.col("ticket_id").isNotNull())
        .groupBy("ticket_id")
        .agg(F.count(F.lit(1)).alias("occurrences"))
    )

    def append_changes(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn(EPOCH, F.lit(batch_id).cast("bigint")).write.mode("append").parquet(changelog)

    _run(counts.writeStream.outputMode("update").foreachBatch(append_changes), checkpoint)
    return latest_per_key(raw_stream.sparkSession.read.parquet(changelog), ["ticket_id"], ["occurrences"]).where(
        F.col("occurrences") >= 2
    )


def latest_per_key(changelog: DataFrame, keys: list[str], values: list[str]) -> DataFrame:
    """Newest value of each key in an epoch-tagged changelog (a map-side-combined max_by)."""
    latest = changelog.groupBy(*keys).agg(F.max_by(F.struct(*values), F.col(EPOCH)).alias("v"))
    return latest.select(*keys, *[F.col(f"v.{v}").alias(v) for v in values])

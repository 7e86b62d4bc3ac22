"""Skew handling: the salted join path returns exactly the plain join's rows."""

from __future__ import annotations

from pyspark.sql import functions as F

from deskpulse.models import SupportModels
from deskpulse.operators import enrichment, identity
from deskpulse.operators.joins import SALT_COL, hot_keys, hot_keys_by_column, skew_join
from deskpulse.operators.ordering import number_rows


def _bag(df):
    return sorted(tuple(r) for r in df.collect())


def test_skew_join_equals_plain_join(spark):
    # One key holds half of the large side, as a busy sender would.
    big = spark.range(2000).select(
        F.when(F.col("id") % 2 == 0, F.lit("hot")).otherwise((F.col("id") % 37).cast("string")).alias("k"),
        F.col("id"),
    )
    small = spark.createDataFrame([("hot", 1), ("3", 2), ("3", 3), ("x", 4)], "k2 string, v int")
    hot = hot_keys(big, "k", 0.1)
    assert hot == ["hot"]
    for how in ("inner", "left"):
        salted = skew_join(big, small, "k", "k2", how, hot, 8, ["id"])
        plain = big.join(small, big["k"] == small["k2"], how)
        assert _bag(salted.select("k", "id", "v")) == _bag(plain.select("k", "id", "v"))


def test_salted_resolution_and_enrichment_match_broadcast(spark, golden):
    m = SupportModels(golden)
    broadcast = _bag(m.tickets_resolved)
    hot = hot_keys(m.stg_tickets, "requester_email", 0.1)
    salted = identity.tickets_resolved(
        m.stg_tickets, m.stg_investors, m.stg_relationship_managers, hot_emails=hot, max_broadcast_rows=0
    )
    assert _bag(salted) == broadcast
    hot_inv = hot_keys_by_column(m.stg_investors, ["entity_id", "relationship_manager_id"], 0.2)
    enriched = enrichment.investors_enriched(
        m.stg_investors, m.stg_entities, m.stg_partners, m.stg_relationship_managers, hot=hot_inv, max_broadcast_rows=0
    )
    assert _bag(enriched) == _bag(m.investors_enriched)


def test_number_rows_is_a_total_order(spark):
    df = spark.range(500).select(((F.col("id") * 7919) % 500).alias("x"), (F.col("id") % 3).alias("y"))
    numbered = number_rows(df, [F.col("y"), F.col("x")], "pos", ranges=5).collect()
    ordered = sorted(numbered, key=lambda r: (r["y"], r["x"]))
    assert [r["pos"] for r in ordered] == list(range(1, 501))


def test_senders_below_one_percent_are_spread_over_many_partitions(spark):
    """With many partitions, a key that outweighs one of them is salted, however small its share. Senders are made up."""
    tickets = spark.range(20_000).select(
        F.when(F.col("id") % 200 == 0, "busy@x.example").otherwise(F.concat(F.col("id"), F.lit("@x.example"))).alias("requester_email"),
        *[F.lit(None).cast("string").alias(c) for c in identity.STG_TICKET_COLUMNS if c != "requester_email"],
    )
    investors = spark.createDataFrame([("I1", "busy@x.example", "E1", "RM1")], "investor_id string, email string, entity_id string, relationship_manager_id string")
    managers = spark.createDataFrame([("RM1", "rae@x.example")], "rm_id string, email string")
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", 1000)
    try:
        resolved = identity.tickets_resolved(tickets, investors, managers, max_broadcast_rows=0)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    plan = resolved._jdf.queryExecution().toString()
    assert SALT_COL in plan and "busy@x.example" in plan
    assert resolved.where("matched_investor_id = 'I1'").count() == 100

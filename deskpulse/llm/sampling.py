"""Held-out split and bounded samples of training rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window


def is_held_out(doc_id: Column, folds: int = 4, fold: int = 2) -> Column:
    """Whether a document belongs to the held-out fold, by the CRC-32 of its id as text; false without an id."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % folds == fold, F.lit(False))


def sample_ids(ids: DataFrame, most: int, seed: int) -> DataFrame:
    """At most ``most`` ids ``doc_id``, chosen by hash: the same ones whenever the rows are the same."""
    return F.broadcast(ids.select("doc_id").distinct().orderBy(F.xxhash64("doc_id", F.lit(seed)), "doc_id").limit(most))


def sample_groups(ids: DataFrame, group: str, most: int, least: int, seed: int) -> DataFrame:
    """About ``most`` ids ``doc_id`` in all, the same number from each group; a group has ``least`` ids or all that it has.

    The ids are chosen by hash. Before any are sorted, a large group is thinned out by the
    hash to about twice what is wanted of it.
    """
    sizes = ids.groupBy(group).agg(F.count(F.lit(1)).alias("size"))
    wanted = max(least, most // max(1, sizes.count()))
    order = F.xxhash64("doc_id", F.lit(seed))
    thinned = ids.join(F.broadcast(sizes), group).where((F.col("size") < 4 * wanted) | (F.pmod(order, F.floor(F.col("size") / (2 * wanted))) == 0))
    best = F.row_number().over(Window.partitionBy(group).orderBy(order, "doc_id"))
    return thinned.select("doc_id", best.alias("place")).where(F.col("place") <= wanted).select("doc_id").distinct()

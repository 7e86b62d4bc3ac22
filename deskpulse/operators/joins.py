"""Join helpers for skewed keys and size-checked broadcasts.

Support traffic is heavily skewed: one relationship manager's address can send
a tenth (or a third) of all tickets. A plain shuffle join sends every row of
such a key to one task. ``directory_join`` first checks the directory's size:
a small directory is broadcast, which never shuffles the large side. Beyond
that size, ``skew_join`` finds the hot keys with a one-pass frequent-items
sketch (its result is bounded by ``1 / min_share`` keys), spreads the hot keys'
rows of the large side over ``salts`` buckets and copies the matching rows of
the other side into every bucket. Cold keys keep bucket 0 and are joined
exactly as before, so the result is the plain join's result.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DEFAULT_HOT_SHARE = 0.01
MIN_HOT_SHARE = 0.0001  # the finest share that the frequent-items sketch takes
MAX_SALTS = 1024
SALT_COL = "__salt"

# Directories (emails, entities, RMs) are broadcast up to this many rows; about
# 150 bytes a row keeps the broadcast under some 40 MB.
DIRECTORY_BROADCAST_MAX_ROWS = 250_000


def hot_keys_by_column(df: DataFrame, keys: list[str], min_share: float = DEFAULT_HOT_SHARE) -> dict[str, list]:
    """For each column in ``keys``, the values that may hold at least ``min_share`` of the rows.

    One pass of Spark's frequent-items aggregate over all the columns at once.
    It may return a few false positives but never misses a value above the
    share, and returns at most about ``1 / min_share`` values per column, so
    collecting them to the driver is bounded whatever the data size.
    """
    row = df.select(*keys).stat.freqItems(keys, support=min_share).first()
    if row is None:
        return {k: [] for k in keys}
    return {k: sorted(v for v in row[i] if v is not None) for i, k in enumerate(keys)}


def hot_keys(df: DataFrame, key: str, min_share: float = DEFAULT_HOT_SHARE) -> list:
    """Values of one column that may hold at least ``min_share`` of the rows."""
    return hot_keys_by_column(df, [key], min_share)[key]


def partition_share(partitions: int) -> float:
    """The share of rows from which a key is hot: more than an even part for each partition."""
    return max(MIN_HOT_SHARE, min(DEFAULT_HOT_SHARE, 1 / partitions))


def default_salts(spark_conf_partitions: int) -> int:
    return max(2, min(MAX_SALTS, spark_conf_partitions))


def skew_join(
    big: DataFrame,
    small: DataFrame,
    big_key: str,
    small_key: str,
    how: str,
    hot: list,
    salts: int,
    salt_seed_cols: list[str],
) -> DataFrame:
    """Equi-join ``big`` to ``small`` on one key, spreading ``hot`` keys over ``salts`` buckets.

    ``how`` is ``inner`` or ``left`` (``big`` on the left). ``salt_seed_cols``
    pick a row's bucket by hashing its values, so a recomputed task after an
    executor loss assigns every row the same bucket again.
    """
    if how not in ("inner", "left"):
        raise ValueError("skew_join supports inner and left joins")
    if (not hot and how == "inner") or salts < 2:
        return big.join(small, big[big_key] == small[small_key], how)
    # Null keys match nothing; they are spread too, and no copies are needed for them.
    is_hot_big = F.col(big_key).isNull() | F.col(big_key).isin(hot)
    is_hot_small = F.col(small_key).isin(hot)
    big_salted = big.withColumn(
        SALT_COL,
        F.when(is_hot_big, F.pmod(F.xxhash64(*salt_seed_cols), F.lit(salts))).otherwise(F.lit(0)).cast("int"),
    )
    small_salted = small.withColumn(
        SALT_COL,
        F.explode(F.when(is_hot_small, F.sequence(F.lit(0), F.lit(salts - 1))).otherwise(F.array(F.lit(0)))),
    ).withColumnRenamed(SALT_COL, SALT_COL + "_r")
    cond: Column = (big_salted[big_key] == small_salted[small_key]) & (
        big_salted[SALT_COL] == small_salted[SALT_COL + "_r"]
    )
    return big_salted.join(small_salted, cond, how).drop(SALT_COL, SALT_COL + "_r")


def row_count_at_most(df: DataFrame, max_rows: int) -> bool:
    """Whether ``df`` has at most ``max_rows`` rows (counts at most ``max_rows + 1``)."""
    return df.limit(max_rows + 1).count() <= max_rows


def rows_at_most(frames: dict[str, tuple[DataFrame, int]]) -> dict[str, bool]:
    """For each named ``(frame, cap)``, whether the frame has at most ``cap`` rows; one Spark job for all."""
    parts = [df.limit(cap + 1).select(F.lit(name).alias("frame")) for name, (df, cap) in frames.items()]
    counted = reduce(DataFrame.unionByName, parts).groupBy("frame").agg(F.count(F.lit(1)).alias("n"))
    counts = {r["frame"]: r["n"] for r in counted.collect()}
    return {name: counts.get(name, 0) <= cap for name, (_, cap) in frames.items()}


def directory_join(
    big: DataFrame,
    small: DataFrame,
    big_key: str,
    small_key: str,
    how: str,
    salt_seed_cols: list[str],
    hot: list | None = None,
    max_broadcast_rows: int = DIRECTORY_BROADCAST_MAX_ROWS,
    hot_share: float | None = None,
    small_fits: bool | None = None,
) -> DataFrame:
    """Join a large fact side to a keyed directory, safe against hot keys.

    A directory of at most ``max_broadcast_rows`` rows (checked with a count on
    the small side) is broadcast: no shuffle of the large side, so no skew.
    A larger directory is shuffle-joined with the large side's hot keys salted;
    ``hot`` may give them, else one frequent-items pass finds them.
    ``small_fits`` may carry the size check's answer when it was already made.
    """
    if small_fits is None:
        small_fits = row_count_at_most(small, max_broadcast_rows)
    if small_fits:
        return big.join(F.broadcast(small), big[big_key] == small[small_key], how)
    partitions = int(big.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    if hot is None:
        hot = hot_keys(big, big_key, hot_share or partition_share(partitions))
    salts = default_salts(partitions)
    return skew_join(big, small, big_key, small_key, how, hot, salts, salt_seed_cols)


def broadcast_if_small(df: DataFrame, max_rows: int) -> DataFrame:
    """Broadcast ``df`` only after checking it has at most ``max_rows`` rows.

    Runs a count; use it for inputs whose size is bounded by their nature
    (partners, distinct calendar days) but still not trusted blindly.
    """
    return F.broadcast(df) if row_count_at_most(df, max_rows) else df

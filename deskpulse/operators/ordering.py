"""Distributed row numbering in a total order.

A window with ``orderBy`` and no ``partitionBy`` moves every row into one task.
``number_rows`` instead range-partitions the rows on the order, numbers them
inside each range, and adds the row count of all earlier ranges, which is a
table of one row per range and is broadcast. The ranged rows are checkpointed
once: range bounds are sampled, so a second pass could draw other bounds.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from deskpulse.session import shared_folder

_PID = "__range_id"


def number_rows(df: DataFrame, order: list[Column], name: str, ranges: int | None = None) -> DataFrame:
    """Add ``name``: the 1-based position of each row in ``order`` (ties broken as ordered)."""
    if ranges is None:
        ranges = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    shared_folder(df.sparkSession)
    ranged = df.repartitionByRange(ranges, *order).withColumn(_PID, F.spark_partition_id()).checkpoint()
    local = ranged.withColumn("__local", F.row_number().over(Window.partitionBy(_PID).orderBy(*order)))
    sizes = ranged.groupBy(_PID).agg(F.count(F.lit(1)).alias("__n"))
    offsets = sizes.select(
        _PID,
        F.coalesce(
            F.sum("__n").over(Window.orderBy(_PID).rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
        ).alias("__offset"),
    )
    numbered = local.join(F.broadcast(offsets), _PID, "inner")
    return numbered.withColumn(name, (F.col("__offset") + F.col("__local")).cast("bigint")).drop(
        _PID, "__local", "__offset"
    )

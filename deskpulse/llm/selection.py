"""Dropping documents from a table by decisions made on a narrow copy of it."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from deskpulse.operators.joins import broadcast_if_small

MAX_KEYS_BROADCAST = 250_000


def _same() -> Column:
    return F.col("doc_id").eqNullSafe(F.col("__id")) & (F.xxhash64("text") == F.col("__key"))


def _keys(keys: DataFrame) -> DataFrame:
    keys = keys.select(F.col("doc_id").alias("__id"), F.col("text_key").alias("__key")).distinct()
    return broadcast_if_small(keys, MAX_KEYS_BROADCAST)


def without(docs: DataFrame, keys: DataFrame) -> DataFrame:
    """``docs`` but for those whose ``(doc_id, text_key)`` is in ``keys``; ``text_key`` is ``xxhash64(text)``."""
    return docs.join(_keys(keys), _same(), "left_anti")


def only(docs: DataFrame, keys: DataFrame) -> DataFrame:
    """The ``docs`` whose ``(doc_id, text_key)`` is in ``keys``."""
    return docs.join(_keys(keys), _same(), "left_semi")

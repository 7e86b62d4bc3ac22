"""From raw documents to a training mix: filter, deduplicate, decontaminate and mix.

Each stage takes ``(spark, docs, tables_dir)`` and returns the documents it
leaves; its result is written as Parquet and read again by the next stage, so a
lost executor costs one stage at most. The last stage returns the mixed text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deskpulse.llm.decontamination import contained_items
from deskpulse.llm.line_dedup import remove_repeated_lines
from deskpulse.llm.mixing import mix_sources
from deskpulse.llm.ngram_join import one_per_group
from deskpulse.llm.quality_rules import judge
from deskpulse.llm.selection import without
from deskpulse.llm.storage import saved


def filter_by_quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules, or whose host does."""
    return without(docs, judge(docs).filter("NOT kept"))


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Take out lines that repeat an earlier line of any document."""
    return remove_repeated_lines(docs).drop("removed_lines").withColumn("n_chars", F.length("text").cast("bigint"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return one_per_group(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that contain an item of the table ``benchmark``."""
    return without(docs, contained_items(docs, spark.read.parquet(f"{tables_dir}/benchmark.parquet")))


def mix_by_weight(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Mix the sources to their target weights, as texts by output shard and slot."""
    return mix_sources(docs).texts(docs)


STAGES = [
    ("quality rules", filter_by_quality),
    ("line dedup", drop_repeated_lines),
    ("n-gram Jaccard join", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("source mixing", mix_by_weight),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages, one after the other, over the table ``documents``."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs

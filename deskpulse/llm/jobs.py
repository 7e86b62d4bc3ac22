"""Runnable jobs over a folder of corpus tables, one function ``(spark, tables_dir) -> DataFrame`` each."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deskpulse.llm.chat_format import rotate_perspectives
from deskpulse.llm.decontamination import contained_items
from deskpulse.llm.language_id import identify_languages
from deskpulse.llm.line_dedup import remove_repeated_lines
from deskpulse.llm.lm_scoring import cross_entropy_difference
from deskpulse.llm.mixing import mix_sources
from deskpulse.llm.ngram_join import with_components
from deskpulse.llm.quality_classifier import score_quality
from deskpulse.llm.quality_rules import judge
from deskpulse.llm.vector_dedup import link_vectors
from deskpulse.llm.warc import read_records, write_archives
from deskpulse.llm.whitening import whiten
from deskpulse.session import run_folder


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def line_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with the lines taken out that repeat an earlier line of the corpus."""
    return remove_repeated_lines(_table(spark, tables_dir, "documents")).select("doc_id", "text", "removed_lines")


def near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every document, the smallest id among the documents that near copies connect it with."""
    return with_components(_table(spark, tables_dir, "documents")).select("doc_id", "n_shingles", "component_id")


def quality_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality measures of every document, and whether it and its host pass the rules."""
    return judge(_table(spark, tables_dir, "documents")).drop("text_key")


def mixture_shares(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of every document go into a mix of the sources by weight."""
    return mix_sources(_table(spark, tables_dir, "documents")).document_shares()


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which documents contain which benchmark items."""
    return contained_items(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "benchmark")).drop("text_key")


def dialogue_perspectives(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every conversation, rendered once for each participant as the assistant."""
    return rotate_perspectives(_table(spark, tables_dir, "conversations"))


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all pages to web archives, then describe every record as read back."""
    index = write_archives(_table(spark, tables_dir, "pages"), run_folder(spark, "archives"))
    return read_records(index).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How likely each document is of good quality, learnt from trusted and unlabelled documents."""
    return score_quality(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "labels"))


def languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, learnt from documents whose language is known."""
    return identify_languages(_table(spark, tables_dir, "documents"))


def target_likeness(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much every document resembles those labelled good and not toxic, by two language models."""
    good = _table(spark, tables_dir, "labels").filter("quality = 1 AND toxic = 0")
    return cross_entropy_difference(_table(spark, tables_dir, "documents"), good)


def near_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every embedding, how many others of its label are close to it, and the group that they connect it with."""
    return link_vectors(_table(spark, tables_dir, "embeddings"))


def whitened_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every embedding on the four leading principal components, with how exact they are."""
    found = whiten(_table(spark, tables_dir, "embeddings"))
    return found.withColumn("deviation", F.col("deviation").try_cast("bigint"))

"""Quality rules per document, and verdicts on whole hosts from how often their documents fail.

A host with few documents says little about itself. Its share of failures is
therefore shrunk towards the share of all hosts, with a beta prior whose
strength is estimated from how much the hosts differ.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from deskpulse.llm.columns import ascii_words, bind, word_windows
from deskpulse.llm.storage import saved
from deskpulse.operators.joins import broadcast_if_small

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
MAX_HOST_FAILURES = 0.5
MAX_HOSTS_BROADCAST = 100_000
_BLANK = r"[^\x20\x09-\x0D]"

#: Rules whose failures count against a host: what a document fails, by its measures.
RULES = {
    "short": f"n_words < {MIN_WORDS}",
    "repeats": f"100 * n_repeat_words > {MAX_REPEATED_PERCENT} * n_words",
    "symbols": "10 * n_symbols > n_words",
    "same_lines": "10 * n_dup_lines > 3 * n_lines",
    "long_words": "word_chars > 15 * n_words",
}


def _repeated_words(words: Column) -> Column:
    """How many words lie in a three-word window that the text has twice or more."""

    def places(bits: Column) -> Column:
        """Where such windows start. A window's hash gives up its top bits to hold its place, so that plain numbers are sorted."""
        shifted = F.transform(word_windows(words, 3), lambda h, i: F.call_function("shiftleft", h, bits) + i)

        def equal(x: Column, y: Column) -> Column:
            return F.call_function("shiftrightunsigned", x.bitwiseXOR(y), bits) == 0

        again = bind(F.sort_array(shifted), lambda s: F.filter(s, lambda x, k: equal(x, F.get(s, k + 1)) | equal(x, F.get(s, k - 1))))
        mask = F.call_function("shiftleft", F.lit(1).cast("bigint"), bits) - 1
        return F.sort_array(F.transform(again, lambda x: x.bitwiseAND(mask)))

    # Windows may overlap: each start adds the words since the last one, three at most.
    start = F.struct(F.lit(-3).cast("bigint").alias("last"), F.lit(0).cast("bigint").alias("total"))
    return F.aggregate(
        bind(F.ceil(F.log2(F.size(words) + 1)).cast("int"), places),
        start,
        lambda a, i: F.struct(i.alias("last"), (a["total"] + F.least(F.lit(3).cast("bigint"), i - a["last"])).alias("total")),
        lambda a: a["total"],
    )


def measure(docs: DataFrame, host: str = "source") -> DataFrame:
    """``doc_id, text_key, host`` and the measures of each document's whole text, one row for each row of ``docs``."""
    text = F.coalesce("text", F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(_BLANK))

    def measures(words: Column) -> Column:
        return F.struct(
            F.size(words).cast("bigint").alias("n_words"),
            F.length(F.array_join(words, "")).cast("bigint").alias("word_chars"),
            _repeated_words(words).alias("n_repeat_words"),
        )

    def line_counts(found: Column) -> Column:
        return F.struct(F.size(found).cast("bigint").alias("n_lines"), (F.size(found) - F.size(F.array_distinct(found))).cast("bigint").alias("n_dup_lines"))

    return docs.select(
        "doc_id",
        F.xxhash64("text").alias("text_key"),
        F.col(host).alias("host"),
        bind(ascii_words(text), measures).alias("w"),
        bind(lines, line_counts).alias("l"),
        F.regexp_count(text, F.lit("[#*$%&|<>]")).cast("bigint").alias("n_symbols"),
    ).select("doc_id", "text_key", "host", "w.*", "l.*", "n_symbols")


def failing_hosts(measured: DataFrame, most: float = MAX_HOST_FAILURES) -> DataFrame:
    """Hosts of which more than the share ``most`` of documents, after shrinking, fails the same rule."""
    failures = [F.sum(F.expr(rule).cast("bigint")).alias(name) for name, rule in RULES.items()]
    hosts = saved(measured.filter("host IS NOT NULL").groupBy("host").agg(F.count(F.lit(1)).alias("n"), *failures), "host-failures")
    prior = hosts.agg(
        *[(F.sum(r) / F.sum("n")).alias(f"{r}_mean") for r in RULES],
        *[F.var_pop(F.col(r) / F.col("n")).alias(f"{r}_spread") for r in RULES],
    ).first()
    bad = F.lit(False)
    for rule in RULES:
        mean, spread = prior[f"{rule}_mean"] or 0.0, prior[f"{rule}_spread"] or 0.0
        strength = min(max(mean * (1 - mean) / spread - 1, 1.0), 1e6) if spread > 0 else 1e6
        bad = bad | ((F.col(rule) + mean * strength) / (F.col("n") + strength) > most)
    return hosts.filter(bad).select("host")


def judge(docs: DataFrame, host: str = "source", max_host_failures: float = MAX_HOST_FAILURES) -> DataFrame:
    """One row for each row of ``docs``: ``doc_id, text_key``, its measures, ``base_failed`` and ``kept``.

    Words are runs of anything but ASCII white space. ``word_chars`` counts their
    characters, ``n_symbols`` the characters ``#*$%&|<>``, ``n_dup_lines`` the lines
    with a word that equal an earlier line, ``n_repeat_words`` the words inside
    three-word windows that occur twice or more (compared by 64-bit hashes).
    ``base_failed``: fewer than 50 words, or over half of them in such windows.
    A document is kept if it didn't fail and its host has no failing rule.

    A null text counts as an empty one and fails. Documents with a null host are
    judged by themselves alone. Rows with repeated or null ids are judged one by one;
    an empty table gives an empty result. Further columns of ``docs`` are ignored.
    """
    measured = saved(measure(docs, host), "quality-measures")
    bad = broadcast_if_small(failing_hosts(measured, max_host_failures).withColumn("host_failed", F.lit(True)), MAX_HOSTS_BROADCAST)
    failed = F.expr(RULES["short"]) | F.expr(RULES["repeats"])
    judged = measured.join(bad, "host", "left").withColumn("base_failed", failed)
    return judged.select(
        "doc_id", "text_key", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
        (~F.col("base_failed") & F.col("host_failed").isNull()).alias("kept"),
    )

"""Scoring documents by cross-entropy difference between two language models.

A bigram model of trusted target documents and one of the whole corpus share
one vocabulary, one smoothing and one word order. What the target model finds
more likely than the background model, per word, resembles the target.

The vocabulary is every word of the corpus. No task or driver holds all counts:
documents are dealt into chunks of a few megabytes, and each chunk asks once for
each of its distinct words and word pairs. The askings meet in buckets of equal
ranges of hashes, which add them up and send every chunk what the others have.
A word that fills the corpus is one number in each chunk's asking.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deskpulse.llm.words import hash_words, shingles

CHUNK_BYTES = 4 << 20
# How often a word must occur before its pairs weigh as much as single words. Most pairs of a corpus occur once, so few say much.
SMOOTHING = 5000.0

_KIND = np.uint64(1)


def _pack(values: np.ndarray) -> bytes:
    """Whole numbers as bytes, all lowest bytes first: those of small numbers are mostly zeros in a row and compress well."""
    return np.ascontiguousarray(values.astype(np.uint64).view(np.uint8).reshape(-1, 8).T).tobytes()


def _unpack(data: bytes) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(8, -1).T).view(np.uint64).reshape(-1)


class _Chunk:
    """The documents of one chunk, with a key for each word and then for each pair of neighbouring words of a text.

    Keys are hashes, even for words and odd for pairs. ``owner`` has each key's document.
    """

    def __init__(self, rows: pa.Table) -> None:
        rows = rows.combine_chunks()
        docs = rows.filter(pc.invert(rows.column("marks")))
        self.ids = docs.column("doc_id")
        self.target = pc.is_in(self.ids, value_set=rows.filter(rows.column("marks")).column("doc_id")).to_numpy()
        texts = docs.column("text").combine_chunks()
        words, bounds = hash_words(texts)
        self.lengths = np.diff(bounds)
        owner = np.repeat(np.arange(len(self.lengths)), self.lengths)
        self.first = np.flatnonzero(owner[1:] == owner[:-1])
        self.keys = np.concatenate([words & ~_KIND, shingles(words, 2)[self.first] | _KIND])
        self.owner = np.concatenate([owner, owner[self.first]])


def _ask(buckets: int) -> Callable[[pa.Table], pa.Table]:
    starts = np.array([i * (1 << 64) // buckets for i in range(buckets)], np.uint64)

    def ask(rows: pa.Table) -> pa.Table:
        chunk = _Chunk(rows)
        keys, counts = np.unique(chunk.keys, return_counts=True)
        some, some_counts = np.unique(chunk.keys[chunk.target[chunk.owner]], return_counts=True)
        target = np.zeros_like(counts)
        target[np.searchsorted(keys, some)] = some_counts
        cuts = [*np.searchsorted(keys, starts).tolist(), len(keys)]
        parts = [slice(a, b) for a, b in zip(cuts[:-1], cuts[1:], strict=True)]
        columns = {
            "bucket": pa.array(range(buckets), pa.int32()),
            "chunk": pa.array([rows.column("chunk")[0].as_py()] * buckets, pa.int32()),
            # Steps between sorted keys have fewer bytes than the keys.
            "steps": pa.array([_pack(np.diff(keys[p], prepend=np.uint64(0))) for p in parts], pa.binary()),
            "counts": pa.array([_pack(counts[p]) for p in parts], pa.binary()),
            "target": pa.array([_pack(target[p]) for p in parts], pa.binary()),
        }
        return pa.table(columns)

    return ask


def _answer(rows: pa.Table) -> pa.Table:
    """For each chunk that asked, how often the other chunks have its keys, and the bucket's totals over all words."""
    asked = [np.cumsum(_unpack(s), dtype=np.uint64) for s in rows.column("steps").to_pylist()]
    ends = np.cumsum([len(a) for a in asked])[:-1]
    keys, place = np.unique(np.concatenate(asked), return_inverse=True)
    words = keys & _KIND == 0
    columns = {"chunk": rows.column("chunk"), "bucket": rows.column("bucket"), "words": pa.array([int(words.sum())] * len(asked), pa.int64())}
    for name in ("counts", "target"):
        own = np.concatenate([_unpack(c) for c in rows.column(name).to_pylist()]).astype(np.int64)
        sums = np.bincount(place, own, len(keys)).astype(np.int64)
        columns[name] = pa.array([_pack(x) for x in np.split(sums[place] - own, ends)], pa.binary())
        columns[f"{name}_total"] = pa.array([int(sums[words].sum())] * len(asked), pa.int64())
    return pa.table(columns)


def _score(rows: pa.Table, answers: pa.Table) -> pa.Table:
    chunk = _Chunk(rows)
    answers = answers.sort_by("bucket")
    vocabulary = pc.sum(answers.column("words")).as_py() or 0
    keys, place = np.unique(chunk.keys, return_inverse=True)
    # How often each key's own document has it: no document may vouch for itself.
    _, at, own = np.unique(chunk.owner * len(keys) + place, return_inverse=True, return_counts=True)
    own = own[at]
    n, first = len(chunk.keys) - len(chunk.first), chunk.first
    owner = chunk.owner[:n]
    totals = {c: pc.sum(answers.column(f"{c}_total")).as_py() - chunk.lengths * inside for c, inside in (("counts", 1), ("target", chunk.target))}
    scale = (totals["target"] / np.maximum(totals["counts"], 1))[chunk.owner]
    losses = {}
    for name, inside in (("counts", np.ones(len(chunk.target), bool)), ("target", chunk.target)):
        mine = inside[chunk.owner]
        others = np.concatenate([_unpack(c) for c in answers.column(name).to_pylist()]).astype(np.int64)
        counts = (others + np.bincount(place[mine], minlength=len(keys)))[place] - own * mine
        if name == "counts":
            # As if the background were as large as the target; else the larger model would find every rare pair less likely.
            counts = counts * scale
        single = (counts[:n] + 1) / (totals["target"][owner] + vocabulary)
        pairs = (counts[n:] + SMOOTHING * single[first + 1]) / (counts[:n][first] + SMOOTHING)
        sums = np.bincount(owner[first], -np.log(pairs), len(chunk.lengths))
        losses[name] = pa.array(np.where(chunk.lengths > 1, sums / np.maximum(chunk.lengths - 1, 1), np.nan), from_pandas=True)
    return pa.table({"doc_id": chunk.ids, "n_words": pa.array(chunk.lengths, pa.int64()), "target_loss": losses["target"], "background_loss": losses["counts"]})


def cross_entropy_difference(docs: DataFrame, target: DataFrame) -> DataFrame:
    """``(doc_id, n_words, target_loss, background_loss, difference)`` for each row of ``docs`` (``doc_id, text``).

    ``target`` has the ids ``doc_id`` of the documents to resemble; the background
    is all of ``docs``. Each document is scored by what both models learnt from the
    other documents. Losses are nats per word pair of the whole text; a lower
    difference is closer to the target. Texts of fewer than two words, null ones
    too, have null losses. Without target documents every word costs both
    models the same.
    """
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    chunks = size // CHUNK_BYTES + 1
    doc_id = F.col("doc_id").cast("bigint")
    chosen = target.select(doc_id.alias("doc_id")).filter("doc_id IS NOT NULL").distinct()
    rows = docs.select(doc_id.alias("doc_id"), "text", F.lit(False).alias("marks"))
    rows = rows.unionByName(chosen.select("doc_id", F.lit(None).cast("string").alias("text"), F.lit(True).alias("marks")))
    chunk = F.pmod(F.when(F.col("doc_id").isNull(), F.xxhash64("text")).otherwise(F.xxhash64("doc_id")), F.lit(chunks)).cast("int")
    # Both uses below read the same shuffled texts.
    rows = rows.withColumn("chunk", chunk).repartition("chunk")
    asked = rows.groupBy("chunk").applyInArrow(_ask(chunks), "bucket int, chunk int, steps binary, counts binary, target binary")
    answers = asked.groupBy("bucket").applyInArrow(
        _answer, "chunk int, bucket int, words bigint, counts binary, counts_total bigint, target binary, target_total bigint"
    )
    scored = rows.groupBy("chunk").cogroup(answers.groupBy("chunk")).applyInArrow(
        _score, "doc_id bigint, n_words bigint, target_loss double, background_loss double"
    )
    return scored.withColumn("difference", F.col("target_loss") - F.col("background_loss"))

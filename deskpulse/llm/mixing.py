"""Mixing the sources of a corpus to target weights, in blocks of a fixed number of words.

The texts of a source form one stream, cut into blocks. Each output shard gets
a random number of blocks from every source: a multinomial draw, conditioned on
the sources' exact totals. Its slots run through a pseudorandom permutation of
the source's blocks, a new one for each pass, so any shard can be made by itself
and again, and no list of all blocks is ever shuffled or held.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from deskpulse.llm.columns import ascii_words, bind
from deskpulse.llm.storage import saved
from deskpulse.llm.words import count_words, mix

WEIGHTS = (5.0, 2.0, 1.0)
MAX_REPEATS = 3
BLOCK_WORDS = 128
SHARD_SLOTS = 4096
_CHUNK_DOCS = 5000
_MOST_DRAWN = 10**9  # numpy's limit for hypergeometric draws
_FEW = 10**5


@dataclass(frozen=True)
class SourcePlan:
    """What one source gives to the mix; ``number`` is its place in code-point order, null last."""

    number: int
    source: str | None
    docs: int
    size: int
    target: float
    blocks: int
    slots: int


def share_out(sizes: Sequence[int], weights: Sequence[float], total: float, most: float = MAX_REPEATS) -> list[float]:
    """Targets in proportion to ``weights``, none above ``most`` times its size; the excess is shared out again."""
    targets, open_ = [0.0] * len(sizes), {i for i, s in enumerate(sizes) if s}
    left = min(total, most * sum(sizes))
    while open_:
        weight = sum(weights[i] for i in open_)
        full = {i for i in open_ if left * weights[i] / weight >= most * sizes[i]}
        if not full:
            for i in open_:
                targets[i] = left * weights[i] / weight
            break
        for i in full:
            targets[i] = float(most * sizes[i])
        left -= sum(targets[i] for i in full)
        open_ -= full
    return targets


def permute(i: np.ndarray, n: int, key: int) -> np.ndarray:
    """A pseudorandom permutation of ``range(n)``, at the places ``i``: a Feistel cipher, repeated until below ``n``."""
    half = np.uint64(max(1, (max(n - 1, 1).bit_length() + 1) // 2))
    mask = (np.uint64(1) << half) - np.uint64(1)
    out, todo = i.astype(np.uint64), np.arange(len(i))
    while len(todo):
        left, right = out[todo] >> half, out[todo] & mask
        for step in range(4):
            left, right = right, left ^ (mix(right + np.uint64((key * 4 + step) * 0x9E3779B97F4A7C15 % (1 << 64))) & mask)
        out[todo] = (left << half) | right
        todo = todo[out[todo] >= n]
    return out.astype(np.int64)


def draw_without_return(counts: np.ndarray, size: int, rng: np.random.Generator) -> np.ndarray:
    """How many of ``size`` blocks, drawn at random from ``counts`` blocks of each source, belong to each source.

    Beyond numpy's limit the draw uses what it tends to: a binomial one for a source
    with few blocks among many others, a normal one for a source with many.
    """
    total = int(counts.sum())
    if total < _MOST_DRAWN:
        return rng.multivariate_hypergeometric(counts, size, method="marginals")
    drawn = np.zeros_like(counts)
    for i, count in enumerate(counts.tolist()):
        share, others = size / total, total - count
        if count < _FEW:
            x = int(rng.binomial(count, share))
        else:
            x = round(rng.normal(count * share, (count * share * (others / total) * (total - size) / max(total - 1, 1)) ** 0.5))
        # No more than there are or are wanted, and no fewer than the other sources leave open.
        drawn[i] = min(max(x, size - others, 0), count, size)
        size, total = size - int(drawn[i]), others
        if not total:
            break
    return drawn


def shard_draws(slots: np.ndarray, shard_slots: int, seed: int, first: int, end: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """``(shard, counts, before)`` for the shards from ``first`` to ``end``: blocks by source in it, and in all shards before it.

    The totals are split in halves again and again, so one shard costs a
    logarithmic number of draws and none depends on another task.
    """
    shards = -(-int(slots.sum()) // shard_slots)

    def split(a: int, b: int, here: np.ndarray, before: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        if b <= first or a >= end:
            return
        if b - a == 1:
            yield a, here, before
            return
        middle = (a + b) // 2
        left = draw_without_return(here, (middle - a) * shard_slots, np.random.default_rng([seed, a, b]))
        yield from split(a, middle, left, before)
        yield from split(middle, b, here - left, before + left)

    if shards:
        yield from split(0, shards, slots, np.zeros_like(slots))


def _fill_shards(plans: list[SourcePlan], shard_slots: int, seed: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    slots = np.array([p.slots for p in plans], np.int64)

    def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for wanted in batch.column(0).to_pylist():
                for shard, counts, before in shard_draws(slots, shard_slots, seed, wanted, wanted + 1):
                    number = np.repeat(np.arange(len(plans)), counts)
                    block = np.empty(len(number), np.int64)
                    at = 0
                    for plan, count, start in zip(plans, counts.tolist(), before.tolist(), strict=True):
                        turns, places = np.divmod(np.arange(start, start + count), max(plan.blocks, 1))
                        for turn in np.unique(turns).tolist():
                            mine = np.flatnonzero(turns == turn)
                            block[at + mine] = permute(places[mine], plan.blocks, (seed * 1009 + plan.number) * 1009 + turn)
                        at += count
                    order = np.random.default_rng([seed, shard]).permutation(len(number))
                    columns = [np.full(len(number), shard), np.arange(len(number)), number[order], block[order]]
                    yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["shard", "slot", "number", "block"])

    return fill


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        columns = [batch.column(c) for c in ("doc_id", "text_key", "source")]
        yield pa.RecordBatch.from_arrays([*columns, pa.array(count_words(batch.column("text")))], ["doc_id", "text_key", "source", "size"])


@dataclass(frozen=True)
class Mixture:
    """``documents``: every document with its source's plan and its place in the source's stream.
    ``pieces``: the mix, as the words ``first_word .. first_word + n_words - 1`` of documents, by shard and slot."""

    documents: DataFrame
    pieces: DataFrame

    def document_shares(self) -> DataFrame:
        """One row per document: ``doc_id, size, source_size, target, taken`` (words the mix takes, repeats counted)."""
        taken = self.pieces.groupBy("number", "start").agg(F.sum("n_words").alias("taken"))
        docs = self.documents
        some = docs.filter("size > 0").join(taken, ["number", "start"], "left")
        columns = ["doc_id", "size", "source_size", "target", F.coalesce("taken", F.lit(0).cast("bigint")).alias("taken")]
        return some.select(*columns).union(docs.filter("size = 0").withColumn("taken", F.lit(0).cast("bigint")).select(*columns))

    def texts(self, docs: DataFrame) -> DataFrame:
        """The mix with its words: ``shard, slot, part, source, doc_id, text``; the parts of a slot make up its block."""
        words = docs.select(F.col("doc_id").cast("bigint").alias("d"), F.xxhash64("text").alias("k"), "text").dropDuplicates(["d", "k"])
        same = F.col("doc_id").eqNullSafe(F.col("d")) & (F.col("text_key") == F.col("k"))
        some = bind(ascii_words(F.col("text")), lambda w: F.transform("cuts", lambda c: F.struct(c["shard"], c["slot"], c["part"], F.array_join(F.slice(w, c["at"], c["n"]), " ").alias("text"))))
        # A document's pieces travel as a list, so that its text moves once; the list is as long as the text allows.
        cut = F.struct("shard", "slot", F.col("start").alias("part"), (F.col("first_word") + 1).cast("int").alias("at"), F.col("n_words").cast("int").alias("n"))
        cuts = self.pieces.groupBy("number", "start", "source", "doc_id", "text_key").agg(F.collect_list(cut).alias("cuts"))
        return cuts.join(words, same).select("source", "doc_id", F.explode(some).alias("x")).select("x.shard", "x.slot", "x.part", "source", "doc_id", "x.text")


def mix_sources(
    docs: DataFrame,
    weights: Sequence[float] = WEIGHTS,
    share: float = 1.0,
    max_repeats: int = MAX_REPEATS,
    block_words: int = BLOCK_WORDS,
    shard_slots: int = SHARD_SLOTS,
    seed: int = 0,
) -> Mixture:
    """Mix ``docs`` (``doc_id``, ``text``, ``source``) so that sources have words in proportion to their weights.

    Sources take the weights in code-point order, null last, starting over when
    they run out. The mix has ``share`` times the words of ``docs``. No source, and
    so no document, is taken more than ``max_repeats`` times; what that leaves over
    goes to the other sources. Each source's words come within a block of its
    target. The same rows and seed give the same mix in any session.

    Null and blank texts have no words and are never taken. Rows that repeat id and
    text count each. Other columns are ignored; an empty table gives an empty mix.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.xxhash64("text").alias("text_key"), F.col("source").cast("string").alias("source"), "text")
    sized = saved(texts.mapInArrow(_count, "doc_id bigint, text_key bigint, source string, size bigint"), "document-sizes")
    rows = sized.groupBy("source").agg(F.count(F.lit(1)).alias("docs"), F.sum("size").alias("size")).collect()
    rows.sort(key=lambda r: (r["source"] is None, r["source"] or ""))
    targets = share_out([r["size"] for r in rows], [weights[i % len(weights)] for i in range(len(rows))], share * sum(r["size"] for r in rows), max_repeats)
    plans = []
    for i, (r, target) in enumerate(zip(rows, targets, strict=True)):
        blocks = -(-r["size"] // block_words)
        turns = int(target // r["size"]) if r["size"] else 0
        slots = turns * blocks + (round((target - turns * r["size"]) / block_words) if r["size"] else 0)
        plans.append(SourcePlan(i, r["source"], r["docs"], r["size"], target, blocks, min(slots, max_repeats * blocks)))

    schema = "number bigint, source string, docs bigint, source_size bigint, target double"
    known = spark.createDataFrame([(p.number, p.source, p.docs, p.size, p.target) for p in plans], schema)
    placed = sized.withColumnRenamed("source", "s").join(F.broadcast(known), F.col("s").eqNullSafe(F.col("source"))).drop("s")
    # A source's stream: chunks of some thousand documents, so that a large source is summed by many tasks.
    chunk = F.pmod(F.xxhash64("text_key", "doc_id"), F.ceil(F.col("docs") / _CHUNK_DOCS))
    placed = placed.withColumn("chunk", chunk)
    chunks = placed.groupBy("number", "chunk").agg(F.sum("size").alias("words"))
    chunks = chunks.select("number", "chunk", (F.sum("words").over(Window.partitionBy("number").orderBy("chunk")) - F.col("words")).alias("base"))
    within = Window.partitionBy("number", "chunk").orderBy("text_key", "doc_id").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    started = placed.withColumn("within", F.sum("size").over(within) - F.col("size")).join(chunks, ["number", "chunk"])
    documents = saved(started.withColumn("start", F.col("base") + F.col("within")).drop("base", "within", "chunk", "docs"), "document-places")

    shards = -(-sum(p.slots for p in plans) // shard_slots)
    slots = spark.range(shards).mapInArrow(_fill_shards(plans, shard_slots, seed), "shard bigint, slot bigint, number bigint, block bigint")
    block = F.explode(F.sequence(F.floor(F.col("start") / block_words), F.floor((F.col("start") + F.col("size") - 1) / block_words)))
    spans = documents.filter("size > 0").withColumn("block", block)
    first = F.greatest(F.col("block") * block_words - F.col("start"), F.lit(0))
    last = F.least((F.col("block") + 1) * block_words - F.col("start"), F.col("size"))
    spans = spans.select("number", "block", "source", "doc_id", "text_key", "start", first.alias("first_word"), (last - first).alias("n_words"))
    # Spark takes the mix for small, by the few rows that it is made from, and would send all of it to every task.
    return Mixture(documents, slots.hint("merge").join(spans, ["number", "block"]))

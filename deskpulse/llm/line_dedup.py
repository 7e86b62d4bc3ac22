"""Removal of lines that repeat, exactly or nearly, an earlier line of the corpus.

An exact set-similarity join over lines: a line's tokens are its five-word
shingles, ordered by how rare they are in the corpus. Lines that can be similar
share one of their first tokens, and the lengths of both lines and the place of
that token rule out most pairs before whole lines are compared. A line of fewer
words is one token of all its words, so only its exact repeats are found.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deskpulse.llm.columns import bind
from deskpulse.llm.near_sets import prefix_length, similar_pairs
from deskpulse.llm.rarity import rarity_order, shingle_levels
from deskpulse.llm.storage import saved
from deskpulse.llm.words import SHINGLE_WORDS, hash_words, mix, shingles, text_slices, whole_shingles

SIMILAR_PERCENT = 75
_LAST = (1 << 63) - 1


@dataclass(frozen=True)
class _Lines:
    """The lines of some texts that have words, with their sets end to end."""

    row: np.ndarray
    number: np.ndarray
    sizes: np.ndarray
    elements: np.ndarray

    @property
    def starts(self) -> np.ndarray:
        return np.cumsum(self.sizes) - self.sizes

    def nodes(self) -> np.ndarray:
        """One signed 64-bit value for each set."""
        if not len(self.sizes):
            return np.zeros(0, np.int64)
        mixed = mix(self.elements + np.repeat(self.sizes, self.sizes).astype(np.uint64))
        return mix(np.add.reduceat(mixed, self.starts)).view(np.int64)

    def prefixes(self, percent: int) -> pa.Array:
        """The first elements of each set, as many as a similar set must meet."""
        lengths = prefix_length(self.sizes, percent)
        place = np.arange(len(self.elements)) - np.repeat(self.starts, self.sizes)
        first = self.elements[place < np.repeat(lengths, self.sizes)]
        offsets = np.concatenate([[0], np.cumsum(lengths)]).astype(np.int32)
        return pa.ListArray.from_arrays(pa.array(offsets), pa.array(first.view(np.int64)))


def _lines(texts: pa.Array, order: Callable[[np.ndarray], np.ndarray], short: bool) -> _Lines:
    """All lines of ``texts`` at once; ``order`` gives the value by which a set's elements are sorted.

    Lines of fewer than ``SHINGLE_WORDS`` words are left out unless ``short``.
    """
    split = pc.split_pattern(pc.fill_null(texts.cast(pa.large_string()), ""), "\n")
    offsets = split.offsets.to_numpy()
    lines = split.values.slice(offsets[0], offsets[-1] - offsets[0])
    row = np.repeat(np.arange(len(texts)), np.diff(offsets))
    number = np.arange(len(row)) - (offsets[:-1] - offsets[0])[row]
    # Words can't be counted before hashing, but a line of five has nine bytes at least.
    kept = np.flatnonzero(pc.binary_length(lines).to_numpy(zero_copy_only=False) >= (1 if short else 2 * SHINGLE_WORDS - 1))
    words, bounds = hash_words(lines.take(pa.array(kept)))
    lengths = np.diff(bounds)
    enough = lengths >= (1 if short else SHINGLE_WORDS)
    kept, begins, lengths = kept[enough], bounds[:-1][enough], lengths[enough]
    runs = np.zeros(len(words), np.uint64)
    runs[: max(0, len(words) - SHINGLE_WORDS + 1)] = shingles(words)
    few = lengths < SHINGLE_WORDS
    runs[begins[few]] = whole_shingles(words, begins[few], lengths[few])
    counts = np.maximum(lengths - SHINGLE_WORDS + 1, 1)
    owner = np.repeat(np.arange(len(kept)), counts)
    found = runs[np.arange(len(owner)) + np.repeat(begins - (np.cumsum(counts) - counts), counts)]
    by_value = np.argsort(order(found))
    sort = by_value[np.argsort(owner[by_value], kind="stable")]
    found, owner = found[sort], owner[sort]
    new = np.ones(len(found), bool)
    new[1:] = (found[1:] != found[:-1]) | (owner[1:] != owner[:-1])
    return _Lines(row[kept], number[kept], np.bincount(owner[new], minlength=len(kept)), found[new])


def _places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in text_slices(batch):
            lines = _lines(part.column("text"), lambda found: found, short=True)
            ids = [part.column(c).take(pa.array(lines.row)) for c in ("doc_id", "text_key")]
            yield pa.RecordBatch.from_arrays([*ids, pa.array(lines.number, pa.int64()), pa.array(lines.nodes())], ["doc_id", "text_key", "line", "node"])


def _sets(levels: np.ndarray, percent: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch):
                # A short line shares its element with its exact repeats alone, which are one node already.
                lines = _lines(part.column("text"), lambda found: rarity_order(found, levels), short=False)
                columns = [pa.array(lines.nodes()), pa.array(lines.sizes, pa.int64()), lines.prefixes(percent)]
                yield pa.RecordBatch.from_arrays(columns, ["node", "n", "prefix"])

    return describe


def repeated_lines(docs: DataFrame, percent: int = SIMILAR_PERCENT) -> DataFrame:
    """``(doc_id, text_key, lines)``: for each document with repeats, the numbers (from 0) of the lines to remove.

    See ``remove_repeated_lines``; ``text_key`` is ``xxhash64(text)``.
    """
    texts = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.xxhash64("text").alias("text_key"), "text")
    levels = shingle_levels(texts)
    described = saved(texts.mapInArrow(_places, "doc_id bigint, text_key bigint, line bigint, node bigint"), "lines")
    place = F.struct(F.coalesce("doc_id", F.lit(_LAST)).alias("o1"), F.col("line").alias("o2"), "text_key")
    lines = described.select("doc_id", "text_key", "line", "node", place.alias("place"))
    # Prefixes are computed where they are needed: storing them with every line takes more room than the texts.
    sets = texts.select("text").mapInArrow(_sets(levels, percent), "node bigint, n bigint, prefix array<bigint>")
    sets = sets.groupBy("node").agg(F.first("n").alias("n"), F.first("prefix").alias("prefix"))
    firsts = lines.groupBy("node").agg(F.min("place").alias("first"), F.count(F.lit(1)).alias("copies"))

    def fetch(regions: DataFrame) -> DataFrame:
        # Each distinct line is read again where it occurs first.
        wanted = firsts.join(regions, "node").groupBy("first.text_key", "first.o1")
        wanted = wanted.agg(F.collect_list(F.struct(F.col("first.o2").alias("line"), "node", "regions")).alias("wanted"))
        key = ["text_key", "o1"]
        found = texts.select("text_key", F.coalesce("doc_id", F.lit(_LAST)).alias("o1"), "text").join(wanted, key).dropDuplicates(key)
        line = bind(F.split("text", "\n"), lambda parts: F.transform("wanted", lambda w: F.struct(w.alias("w"), F.get(parts, w["line"].cast("int")).alias("text"))))
        return found.select("o1", F.explode(line).alias("x")).select("o1", F.col("x.w.line").alias("o2"), "x.w.node", "x.w.regions", "x.text")

    later = similar_pairs(sets, fetch, percent, transitive=False).select(F.col("a").alias("node"), F.lit(True).alias("later")).distinct()
    judged = firsts.join(later, "node", "left").filter("copies > 1 OR later")
    removed = lines.join(judged, "node").filter("later OR place <> first")
    return removed.groupBy("doc_id", "text_key").agg(F.sort_array(F.collect_set("line")).alias("lines"))


def remove_repeated_lines(docs: DataFrame, percent: int = SIMILAR_PERCENT) -> DataFrame:
    """``docs`` with repeated lines taken out of ``text``, and their numbers in a new column ``removed_lines``.

    Lines end at ``\\n`` and are compared as sets of five-word shingles (A-Z
    folded). A line goes if any earlier line, by ``doc_id`` and place in the text,
    has a Jaccard similarity of ``percent`` % or more to it, whether or not that
    earlier line stays. Lines of one to four words go if an earlier line has the
    same words. Blank lines always stay.

    ``docs`` needs ``doc_id`` and ``text``; all other columns pass unchanged, also one
    called ``removed_lines``, which the new one replaces. Null texts stay null.
    Documents without an id come last in the order. Rows that repeat both id and
    text are one document and lose the same lines.
    """
    found = repeated_lines(docs, percent).select(F.col("doc_id").alias("__id"), F.col("text_key").alias("__key"), F.col("lines").alias("__lines"))
    same = F.col("doc_id").cast("bigint").eqNullSafe(F.col("__id")) & (F.xxhash64("text") == F.col("__key"))
    joined = docs.drop("removed_lines").join(found, same, "left")
    lines = F.filter(F.split("text", "\n"), lambda _, i: ~F.array_contains("__lines", i.cast("bigint")))
    return joined.withColumn("text", F.when(F.col("__lines").isNull(), F.col("text")).otherwise(F.array_join(lines, "\n"))).select(
        *[F.col(f"`{c}`") for c in docs.columns if c != "removed_lines"], F.coalesce("__lines", F.array().cast("array<bigint>")).alias("removed_lines")
    )

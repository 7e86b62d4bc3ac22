"""Exact search for similar sets, shared by the document and the line operators.

Two sets with a Jaccard similarity of ``percent`` % must share one of their
first elements in any common order (the prefix filter). One of the sets that
share such an element is their pivot, and all sets that meet a pivot form its
region with it. Inside a region each set is measured against the earliest one.
Sets similar to it are settled. The others are compared with those sets only
whose distance to it differs by no more than two similar sets' distance can (the
triangle inequality). Regions are never expanded into pairs: tasks get whole
texts, which take half the room of their sets, and return one link for each set
they join. A region of more than ``BLOCK`` sets or ``BLOCK_ELEMENTS`` elements is
dealt over several tasks, one for each pair of its blocks.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from deskpulse.llm.storage import saved
from deskpulse.llm.words import list_column, shingle_sets, text_slices

BLOCK = 512
BLOCK_ELEMENTS = 4 << 20


def prefix_length(n: int | np.ndarray, percent: int) -> int | np.ndarray:
    """How many first elements of a set of ``n`` a similar set must meet with its own (of each, for an array)."""
    return n - -(-percent * n // 100) + 1


def regions(sets: DataFrame, percent: int) -> DataFrame:
    """``(pivot, node, n)``: which sets have to be compared in which pivot's region, the pivot itself included.

    Two similar sets meet at the first element they share. What follows it in each
    of them bounds how large the other can be (length and positional filters).
    The sharers of an element are therefore lined up by size and parted wherever no
    smaller set reaches up to the next one. Each part of two or more has a pivot.
    """
    rows = sets.select("node", "n", F.posexplode("prefix").alias("at", "element"))
    # Size and place travel as one number: these rows are by far the most that are shuffled.
    rows = rows.select("element", "node", (F.shiftleft("n", 32) + F.col("at")).alias("extent"))
    by_size = Window.partitionBy("element").orderBy("extent")
    # Nearly all elements have one set, which is first and last in line.
    rows = rows.select("*", F.lag("node").over(by_size).alias("before"), F.lead("node").over(by_size).alias("after"))
    rows = rows.filter("before IS NOT NULL OR after IS NOT NULL").drop("before", "after")
    rows = rows.select("element", "node", F.shiftright("extent", 32).alias("n"), F.col("extent").bitwiseAND(F.lit((1 << 32) - 1)).alias("at"), "extent")
    rows = rows.withColumn("reach", F.floor(((F.col("n") - F.col("at")) * (100 + percent) - F.col("n") * percent) / percent + 1e-6))
    smaller = by_size.rowsBetween(Window.unboundedPreceding, -1)
    rows = rows.withColumn("parted", F.coalesce(F.max("reach").over(smaller) < F.col("n"), F.lit(False)).cast("int"))
    rows = rows.withColumn("part", F.sum("parted").over(by_size.rowsBetween(Window.unboundedPreceding, 0)))
    rows = rows.withColumn("p", F.min(F.struct("node", "n")).over(Window.partitionBy("element", "part")))
    needed = rows.filter("node <> p.node").select("p", F.struct("node", "n").alias("m")).distinct()
    return needed.select(F.col("p.node").alias("pivot"), F.explode(F.array("p", "m")).alias("m")).select("pivot", "m.*").distinct()


class _Region:
    """The sets of one region, or of two of its blocks, the earliest first."""

    def __init__(self, found: pa.ListArray, percent: int) -> None:
        offsets = found.offsets.to_numpy()
        self.sizes = np.diff(offsets)
        _, self.codes = np.unique(found.values.to_numpy()[offsets[0] : offsets[-1]], return_inverse=True)
        self.starts = offsets[:-1] - offsets[0]
        self.percent = percent

    def overlaps(self, x: int) -> np.ndarray:
        """How many elements each set shares with set ``x``."""
        mine = np.zeros(self.codes.max() + 1, np.int64)
        mine[self.codes[self.starts[x] : self.starts[x] + self.sizes[x]]] = 1
        return np.add.reduceat(mine[self.codes], self.starts)

    def similar(self, x: int, shared: np.ndarray) -> np.ndarray:
        return shared * 100 >= (self.sizes + self.sizes[x] - shared) * self.percent


def _links(rows: pa.Table, percent: int, transitive: bool) -> Iterator[tuple[int, int]]:
    node, block = rows.column("node").to_numpy(), rows.column("block").to_numpy()
    own = rows.column("i")[0] == rows.column("j")[0]
    place = np.arange(len(node))
    region = _Region(rows.column("found").combine_chunks(), percent)
    shared = region.overlaps(0)
    settled = region.similar(0, shared)
    # Sets of the first one's own block meet it in that block's task.
    yield from ((int(n), int(node[0])) for n in node[settled & (place > 0) & (own | (block != block[0]))])
    distance = 1 - shared / (region.sizes + region.sizes[0] - shared)
    label = np.where(settled, 0, place)
    for x in np.flatnonzero(~settled):
        others = (place > 0) & (np.abs(distance - distance[x]) <= 1 - percent / 100 + 1e-9) & (own | (block != block[x]))
        others &= (label != label[x]) if transitive else (place < x)
        if others.any():
            near = np.flatnonzero(others & region.similar(x, region.overlaps(x)))
            for y in near if transitive else near[:1]:
                if label[y] != label[x] or not transitive:
                    yield int(node[x]), int(node[y])
                    if transitive:
                        label[label == label[y]] = label[x]


def _compare(percent: int, transitive: bool) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def links(parts: list[pa.Table]) -> pa.RecordBatch:
        found = np.array([pair for part in parts for pair in _links(part, percent, transitive)], np.int64).reshape(-1, 2)
        return pa.RecordBatch.from_arrays([pa.array(found[:, 0]), pa.array(found[:, 1])], ["a", "b"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest: pa.Table | None = None
        for part in (part for batch in batches for part in text_slices(batch)):
            found = list_column(shingle_sets(part.column("text")))
            rows = pa.Table.from_batches([part]).drop_columns("text").append_column("found", found)
            rows = rows if rest is None else pa.concat_tables([rest, rows])
            keys = [rows.column(k).to_numpy() for k in ("pivot", "i", "j")]
            ends = [0, *(np.flatnonzero(np.any([k[1:] != k[:-1] for k in keys], axis=0)) + 1).tolist()]
            yield links([rows.slice(a, b - a) for a, b in zip(ends[:-1], ends[1:], strict=True)])
            rest = rows.slice(ends[-1])
        if rest is not None and rest.num_rows:
            yield links([rest])

    return compare


def similar_pairs(sets: DataFrame, fetch: Callable[[DataFrame], DataFrame], percent: int, transitive: bool) -> DataFrame:
    """Links ``(a, b)`` between similar sets.

    ``sets`` has ``node``, ``n`` (size) and ``prefix`` (first elements, in order).
    ``fetch`` gets ``(node, regions)``, one row a node, and returns the same rows with the
    ``text`` that has the set and with ``o1, o2``, by which sets come first (then by ``node``).
    Texts go from there straight to their regions. With ``transitive`` the links join
    all sets that similarity connects; else every set similar to an earlier one has
    a link to an earlier one, and no other links are returned.
    """
    members = saved(regions(sets, percent), "regions")
    region = Window.partitionBy("pivot")
    blocks = F.greatest(F.count(F.lit(1)).over(region) / BLOCK, F.sum("n").over(region) / BLOCK_ELEMENTS)
    sized = members.withColumn("blocks", F.ceil(blocks).cast("int"))
    # A set meets no more pivots than its prefix has elements.
    found = fetch(sized.groupBy("node").agg(F.collect_list(F.struct("pivot", "blocks")).alias("regions")))
    rows = found.select("node", "o1", "o2", "text", F.explode("regions").alias("r")).select("r.*", "node", "o1", "o2", "text")
    rows = rows.withColumn("block", F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int"))
    rows = rows.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    rows = rows.select("pivot", F.least("block", "other").alias("i"), F.greatest("block", "other").alias("j"), "block", "o1", "o2", "node", "text")
    rows = rows.repartition("pivot", "i", "j").sortWithinPartitions("pivot", "i", "j", "o1", "o2", "node")
    return rows.mapInArrow(_compare(percent, transitive), "a bigint, b bigint")

"""Near-duplicate vectors by sorted projection passes.

Each pass writes a vector as a word of random hashes (which of a few random
directions, or their opposites, it is closest to) and orders all vectors of a
label by that word. Vectors at a small angle mostly get the same first letters,
so they stand close together, and each is compared with the next ``WINDOW`` ones
only. Letters differ by chance, so several independent passes follow each other;
their number rises with the logarithm of the table's size. The verified pairs of
all passes are united into components, and the links inside each component are
then counted exactly, tile by tile.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from math import ceil, log

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from deskpulse.llm.components import component_roots
from deskpulse.llm.storage import saved
from deskpulse.llm.words import list_column
from deskpulse.operators.ordering import number_rows

LEAST_COSINE = 0.98
WINDOW = 128
BLOCK = 2048
#: Letters of a word, and the random directions from which one is chosen.
LETTERS = 8
DIRECTIONS = 64
#: How often two vectors with a cosine of 0.98 get the same letter (measured), and the share of such pairs that all passes together may miss.
SAME_LETTER = 0.73
MISSED = 1e-6


def passes_for(vectors: int) -> int:
    """How many passes bring nearly every close pair of so many vectors into one window."""
    letters = max(1.0, log(max(vectors, 1) / WINDOW) / log(2 * DIRECTIONS))
    return ceil(log(MISSED) / log(1 - SAME_LETTER**letters))


def is_usable(vector: Column) -> Column:
    """Whether a vector has a direction: only finite components, and not all of them zero."""
    finite = F.forall(vector, lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def _unit_rows(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Vectors of one length, as rows of length 1 in double precision."""
    flat = vectors.combine_chunks() if isinstance(vectors, pa.ChunkedArray) else vectors
    rows = flat.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(flat), -1)
    rows /= np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def _spell(passes: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def spell(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        directions: dict[int, np.ndarray] = {}
        for batch in batches:
            sizes = batch.column("size").to_numpy()
            words = np.zeros((batch.num_rows, passes), np.int64)
            for size in np.unique(sizes).tolist():
                if size not in directions:
                    directions[size] = np.random.default_rng(size).normal(size=(passes, LETTERS, size, DIRECTIONS))
                at = np.flatnonzero(sizes == size)
                rows = _unit_rows(batch.column("embedding").take(pa.array(at)))
                for p in range(passes):
                    for letter in directions[size][p]:
                        seen = rows @ letter
                        nearest = np.abs(seen).argmax(axis=1)
                        opposite = np.take_along_axis(seen, nearest[:, None], axis=1)[:, 0] < 0
                        words[at, p] = words[at, p] * (2 * DIRECTIONS) + 2 * nearest + opposite
            columns = [batch.column("node"), batch.column("label"), batch.column("size"), list_column(list(words))]
            yield pa.RecordBatch.from_arrays(columns, ["node", "label", "size", "words"])

    return spell


def _united(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For each of ``n`` places, the first place that the links ``a`` to ``b`` connect it with."""
    first = np.arange(n)
    while True:
        least, now = np.minimum(first[a], first[b]), first.copy()
        np.minimum.at(now, a, least)
        np.minimum.at(now, b, least)
        now = now[now]
        if np.array_equal(now, first):
            return first
        first = now


def _compare_windows(least: float) -> Callable[[pa.Table], pa.Table]:
    def compare(block: pa.Table) -> pa.Table:
        block = block.sort_by("place")
        node = block.column("node").to_numpy()
        run = np.array([block.column(k).to_numpy() for k in ("pass", "space")])
        ends = [0, *(np.flatnonzero((run[:, 1:] != run[:, :-1]).any(axis=0)) + 1).tolist(), len(node)]
        links = [np.empty((2, 0), np.int64)]
        for start, end in zip(ends[:-1], ends[1:], strict=True):
            rows = _unit_rows(block.column("embedding").slice(start, end - start))
            for at in range(0, len(rows), WINDOW):
                x, y = np.nonzero(rows[at : at + WINDOW] @ rows[at : at + 2 * WINDOW].T >= least)
                near = (y > x) & (y - x <= WINDOW)
                links.append(np.array([x[near], y[near]]) + (start + at))
        first = _united(len(node), *np.concatenate(links, axis=1))
        moved = np.flatnonzero(first != np.arange(len(node)))
        return pa.table({"a": node[moved], "b": node[first[moved]]})

    return compare


def _window_links(nodes: DataFrame, least: float) -> DataFrame:
    """Links ``(a, b)`` that connect all pairs found in any window of any pass."""
    passes = passes_for(nodes.count())
    words = nodes.select("node", "label", F.size("embedding").alias("size"), "embedding").mapInArrow(
        _spell(passes), "node bigint, label string, size int, words array<bigint>"
    )
    rows = words.select("node", "label", "size", F.posexplode("words").alias("pass", "word"))
    order = [F.col(k) for k in ("pass", "label", "size", "word", "node")]
    placed = number_rows(rows, order, "place").withColumn("space", F.xxhash64("label", "size"))
    # A block also gets the first rows of the next one, for the windows that reach over its end.
    block = F.floor((F.col("place") - 1) / BLOCK)
    reached = F.filter(F.array(block, block - 1), lambda b: (b == block) | ((b >= 0) & ((F.col("place") - 1) % BLOCK < WINDOW)))
    at = F.struct("pass", "space", "place", reached.alias("blocks"))
    places = placed.groupBy("node").agg(F.collect_list(at).alias("places"))
    found = places.join(nodes.select("node", "embedding"), "node").select("node", "embedding", F.explode("places").alias("p"))
    found = found.select("node", "embedding", "p.pass", "p.space", "p.place", F.explode("p.blocks").alias("block"))
    return found.groupBy("block").applyInArrow(_compare_windows(least), "a bigint, b bigint")


def _count_links(least: float) -> Callable[[pa.Table], pa.Table]:
    def count(tiles: pa.Table) -> pa.Table:
        """Links between the two tiles, or inside the only one, weighted by copies."""
        rows, copies, tile = _unit_rows(tiles.column("embedding")), tiles.column("copies").to_numpy(), tiles.column("tile").to_numpy()
        alone = tiles.column("i")[0] == tiles.column("j")[0]
        linked = np.zeros(len(rows), np.int64)
        for at in range(0, len(rows), 512):
            near = rows[at : at + 512] @ rows.T >= least
            near[np.arange(len(near)), np.arange(at, at + len(near))] = False
            if not alone:
                near &= tile[at : at + 512, None] != tile
            linked[at : at + 512] = near @ copies
        return pa.table({"node": tiles.column("node"), "linked": linked})

    return count


def _exact_links(nodes: DataFrame, members: DataFrame, least: float) -> DataFrame:
    """``(node, linked)``: how many vectors of other nodes of its component each node is close enough to."""
    sized = members.join(members.groupBy("root").agg(F.ceil(F.count(F.lit(1)) / BLOCK).cast("int").alias("tiles")), "root")
    dealt = sized.withColumn("tile", F.pmod(F.xxhash64("node"), F.col("tiles")).cast("int"))
    rows = dealt.join(nodes.select("node", "copies", "embedding"), "node")
    rows = rows.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("tiles") - 1)))
    rows = rows.select("root", F.least("tile", "other").alias("i"), F.greatest("tile", "other").alias("j"), "tile", "node", "copies", "embedding")
    return rows.groupBy("root", "i", "j").applyInArrow(_count_links(least), "node bigint, linked bigint").groupBy("node").agg(F.sum("linked").alias("linked"))


def link_vectors(vectors: DataFrame, least_cosine: float = LEAST_COSINE) -> DataFrame:
    """One row ``(vec_id, n_links, component_id, kept)`` for each row of ``vectors``.

    ``vectors`` needs ``vec_id``, ``embedding`` (an array of numbers) and ``label``;
    other columns are ignored. Vectors of equal labels and lengths link when their
    cosine, in double precision, is at least ``least_cosine``. ``n_links`` counts the
    other rows that a row links with, ``component_id`` is the smallest ``vec_id`` that
    links reach, and ``kept`` marks the row that has it.

    Links are looked for in windows, so a component may stay in two parts with a
    probability of about ``MISSED`` for each pair that alone connects them; inside a
    component every link counts. Exact copies are handled as one vector. Counting takes
    time with the square of the number of different vectors in a component, dealt over
    tasks of two tiles of ``BLOCK`` vectors.

    Rows without a label, and vectors that are null, empty, zero or hold null or
    non-finite components, link with nothing. Rows that repeat an id count as vectors of
    their own. Null ids take part, but are a component's id only where it has no other.
    An empty table gives an empty result.
    """
    usable = F.col("label").isNotNull() & is_usable(F.col("embedding"))
    rows = vectors.select(F.col("vec_id").cast("bigint").alias("vec_id"), F.col("label").cast("string").alias("label"), "embedding")
    classes = rows.filter(usable).groupBy("label", "embedding").agg(F.min("vec_id").alias("first_id"), F.count(F.lit(1)).alias("copies"))
    nodes = saved(classes.withColumn("node", F.xxhash64("label", "embedding")), "distinct-vectors")
    roots = saved(component_roots(_window_links(nodes, least_cosine)), "vector-components")
    members = roots.unionByName(roots.select(F.col("root").alias("node"), "root").distinct())
    linked = members.join(_exact_links(nodes, members, least_cosine), "node")
    # Classes without links or copies need no entry.
    found = nodes.drop("label", "embedding").join(linked, "node", "left").filter("root IS NOT NULL OR copies > 1")
    found = found.select(
        "node", "first_id", F.coalesce("root", "node").alias("root"), (F.coalesce("linked", F.lit(0)) + F.col("copies") - 1).alias("links")
    )
    found = found.join(found.groupBy("root").agg(F.min("first_id").alias("least_id")), "root").select("node", "links", "least_id")
    keyed = rows.select("vec_id", F.when(usable, F.xxhash64("label", "embedding")).alias("node"))
    component = F.when(F.col("links").isNull(), F.col("vec_id")).otherwise(F.col("least_id"))
    return keyed.join(found, "node", "left").select(
        "vec_id",
        F.coalesce("links", F.lit(0)).alias("n_links"),
        component.alias("component_id"),
        F.col("vec_id").eqNullSafe(component).alias("kept"),
    )

"""A trie of conversations by their common beginnings, for planning what a prefix cache saves.

Turns are numbers here: a hash and a length each. Equal conversations are merged
first, then the different ones are dealt in order over range shards. A shard works on
a padded matrix of turn ids, one conversation a row: after sorting the rows, a trie
node starts wherever any column up to its depth changes, and sums between starts
describe all nodes of a depth at once. Nodes that hold a shard's first or last row may
go on in the next shard. Only these few are recombined by Spark, and passed up to
their ancestors in steps of 1, 2, 4, ... levels.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deskpulse.llm.storage import saved
from deskpulse.llm.words import mix
from deskpulse.operators.joins import directory_join

#: Cells of a padded matrix, unless a single conversation is longer.
MAX_CELLS = 1 << 20
_NO_TURN = np.iinfo(np.int64).min
_LAST = np.iinfo(np.int64).max
_NO_ENDS = sha256().hexdigest()

_NODES = {
    "node": pa.int64(),
    "parent": pa.int64(),
    "depth": pa.int64(),
    "conv_id": pa.int64(),
    "parent_conv_id": pa.int64(),
    "n_convs": pa.int64(),
    "n_children": pa.int64(),
    "n_leaves": pa.int64(),
    "saved_tokens": pa.int64(),
    "last_bytes": pa.int64(),
    "ends_sha256": pa.string(),
    "parent_is_edge": pa.bool_(),
    "ancestors": pa.list_(pa.int64()),
}
_NODES_SCHEMA = ", ".join(
    f"{name} {({pa.int64(): 'bigint', pa.string(): 'string', pa.bool_(): 'boolean'}).get(kind, 'array<bigint>')}" for name, kind in _NODES.items()
)


def turn_sequences(turns: DataFrame) -> DataFrame:
    """``(conv_id, turn_ids, turn_bytes)``: each conversation's turns in order, as hashes and UTF-8 lengths of their texts.

    ``turns`` needs ``conv_id, turn, role, text``. A null ``turn`` comes first; rows with equal
    ``turn`` are ordered by hash. Null roles and texts count as empty. Rows without a ``conv_id`` belong to no conversation.
    """
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("role", "text"))
    turn = F.struct(F.col("turn").isNotNull(), "turn", F.xxhash64(role, text).alias("id"), F.octet_length(text).cast("bigint").alias("bytes"))
    ordered = turns.filter("conv_id IS NOT NULL").groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("turns"))
    return ordered.select(F.col("conv_id").cast("bigint").alias("conv_id"), F.col("turns.id").alias("turn_ids"), F.col("turns.bytes").alias("turn_bytes"))


def _members(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Count and hash the sorted ids of each sequence; a sequence may go on over many batches, and is never held whole."""
    last: tuple[int, int, int] | None = None
    digest = sha256()
    for batch in batches:
        found = []
        keys, ids = batch.column("key").to_numpy(), batch.column("conv_id").to_numpy()
        starts = [0, *(np.flatnonzero(keys[1:] != keys[:-1]) + 1).tolist(), len(keys)] if len(keys) else [0]
        for start, end in zip(starts[:-1], starts[1:], strict=True):
            text = ",".join(map(str, ids[start:end].tolist())).encode()
            if last and last[0] == keys[start]:
                digest.update(b"," + text)
                last = (*last[:2], last[2] + end - start)
            else:
                if last:
                    found.append((*last, digest.hexdigest()))
                last, digest = (int(keys[start]), int(ids[start]), end - start), sha256(text)
        yield _members_batch(found)
    yield _members_batch([(*last, digest.hexdigest())] if last else [])


def _members_batch(found: list[tuple[int, int, int, str]]) -> pa.RecordBatch:
    kinds = {"key": pa.int64(), "conv_id": pa.int64(), "n_convs": pa.int64(), "ends": pa.string()}
    columns = zip(*found, strict=True) if found else [()] * 4
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds.values(), strict=True)], list(kinds))


def _padded(values: pa.ListArray, padding: int) -> np.ndarray:
    sizes = np.diff(values.offsets.to_numpy())
    found = np.full((len(values), sizes.max(initial=0)), padding, np.int64)
    found[np.arange(found.shape[1]) < sizes[:, None]] = values.flatten().to_numpy()
    return found


def _shard_nodes(rows: pa.RecordBatch) -> pa.RecordBatch:
    """All nodes of a shard's sequences; those of its first and last row leave out what they save and whether they are leaves."""
    sizes = np.diff(rows.column("turn_ids").offsets.to_numpy())
    ids = _padded(rows.column("turn_ids"), _NO_TURN)
    order = np.lexsort(ids.T[::-1]) if ids.shape[1] else np.arange(len(ids))
    ids, sizes, lengths = ids[order], sizes[order], _padded(rows.column("turn_bytes"), 0)[order]
    n_convs, first = (rows.column(k).to_numpy()[order] for k in ("n_convs", "conv_id"))
    ends = rows.column("ends").take(pa.array(order))
    depths = ids.shape[1] + 1
    # Paths name nodes: the root's is 0, every turn mixes its id in.
    path, changed = np.zeros((len(ids), depths), np.uint64), np.zeros((len(ids), depths + 1), bool)
    for d in range(1, depths):
        path[:, d] = mix(path[:, d - 1] * np.uint64(3) + ids[:, d - 1].view(np.uint64) + np.uint64(1))
    changed[1:, 1:depths] = np.logical_or.accumulate(ids[1:] != ids[:-1], axis=1)
    changed[0] = True
    inside = np.arange(depths + 1) <= sizes[:, None]
    starts = changed & inside
    at = [np.flatnonzero(starts[:, d]) for d in range(depths)]
    leaves, tokens = np.zeros((2, len(ids), depths), np.int64)
    found: list[dict[str, np.ndarray]] = []
    for d in range(depths):
        node = {
            "n_convs": np.add.reduceat(np.where(inside[:, d], n_convs, 0), at[d]),
            "conv_id": np.minimum.reduceat(np.where(inside[:, d], first, _LAST), at[d]),
            "n_children": np.add.reduceat(starts[:, d + 1].astype(np.int64), at[d]),
            "last_bytes": lengths[at[d], d - 1] if d else np.zeros(1, np.int64),
            "edge": (at[d] == 0) | ((at[d] == at[d][-1]) & inside[-1, d]),
        }
        leaves[at[d], d] = (node["n_children"] == 0) & ~node["edge"]
        tokens[at[d], d] = (node["n_convs"] - 1) * node["last_bytes"] * ~node["edge"]
        found.append(node)
    leaves, tokens = (np.cumsum(x[:, ::-1], axis=1)[:, ::-1] for x in (leaves, tokens))
    for d, node in enumerate(found):
        up = np.searchsorted(at[d - 1], at[d], "right") - 1 if d else None
        above = found[d - 1] if d else None
        if above:
            # Children that are edges are counted when they are recombined.
            np.subtract.at(above["n_children"], up, node["edge"].astype(np.int64))
        node |= {
            "node": path[at[d], d].view(np.int64),
            "parent": path[at[d], d - 1].view(np.int64) if d else np.zeros(1, np.int64),
            "depth": np.full(len(at[d]), d),
            "parent_conv_id": above["conv_id"][up] if above else np.zeros(1, np.int64),
            "n_leaves": np.add.reduceat(leaves[:, d], at[d]),
            "saved_tokens": np.add.reduceat(tokens[:, d], at[d]),
            "parent_is_edge": above["edge"][up] if above else np.zeros(1, bool),
            "ends_sha256": np.where(sizes[at[d]] == d, at[d], -1),
            "ancestors": [path[i, d - 2 ** np.arange(d.bit_length())].view(np.int64) if e else None for i, e in zip(at[d], node["edge"], strict=True)],
        }
    columns = {k: np.concatenate([node[k] for node in found]) for k in _NODES if k not in ("ends_sha256", "ancestors")}
    own = np.concatenate([node["ends_sha256"] for node in found])
    columns["ends_sha256"] = ends.take(pa.array(own, mask=own < 0))
    columns["ancestors"] = [a for node in found for a in node["ancestors"]]
    return pa.RecordBatch.from_arrays([pa.array(columns[k], kind) for k, kind in _NODES.items()], list(_NODES))


def _shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        start, width = 0, 1
        for i, size in enumerate(np.diff(batch.column("turn_ids").offsets.to_numpy()).tolist()):
            if i > start and max(width, size) * (i + 1 - start) > MAX_CELLS:
                yield _shard_nodes(batch.slice(start, i - start))
                start, width = i, 1
            width = max(width, size)
        if start < batch.num_rows:
            yield _shard_nodes(batch.slice(start))


def _recombined(edges: DataFrame) -> DataFrame:
    """Nodes that several shards know in part, made whole."""
    parts = edges.groupBy("node").agg(
        *[F.first(c).alias(c) for c in ("parent", "depth", "last_bytes", "ancestors")],
        F.min("conv_id").alias("conv_id"),
        F.max("ends_sha256").alias("ends_sha256"),
        *[F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_tokens")],
    )
    parts = saved(parts, "trie-edges")
    children = parts.filter("depth > 0").groupBy(F.col("parent").alias("node")).agg(F.count(F.lit(1)).alias("edges"))
    whole = parts.join(children, "node", "left").withColumn("n_children", F.col("n_children") + F.coalesce("edges", F.lit(0))).drop("edges")
    own_leaf, own_tokens = (F.col("n_children") == 0).cast("bigint"), (F.col("n_convs") - 1) * F.col("last_bytes")
    whole = saved(whole.withColumns({"leaves_below": own_leaf, "tokens_below": own_tokens}), "trie-edges")
    # After step k a node has the sums of all edges less than 2^k levels below it, itself included.
    for k in range((whole.agg(F.max("depth")).first()[0] or 0).bit_length()):
        above = whole.filter(F.size("ancestors") > k).groupBy(F.get("ancestors", F.lit(k)).alias("node"))
        above = above.agg(F.sum("leaves_below").alias("more_leaves"), F.sum("tokens_below").alias("more_tokens"))
        sums = {f"{c}_below": F.col(f"{c}_below") + F.coalesce(f"more_{c}", F.lit(0)) for c in ("leaves", "tokens")}
        whole = saved(whole.join(above, "node", "left").withColumns(sums).drop("more_leaves", "more_tokens"), "trie-edges")
    sums = {"n_leaves": F.col("n_leaves") + F.col("leaves_below"), "saved_tokens": F.col("saved_tokens") + F.col("tokens_below")}
    return whole.withColumns(sums).withColumns({"parent_is_edge": F.col("depth") > 0, "parent_conv_id": F.lit(None).cast("bigint")})


def prefix_trie(sequences: DataFrame) -> DataFrame:
    """One row for each node of the trie of ``sequences``, rows as ``turn_sequences`` returns them.

    A node of depth d is a distinct sequence of d first turns; the root has none. Its members are the conversations that begin with it:

    * ``conv_id``: the smallest member; ``depth``; ``parent_conv_id``: the parent's ``conv_id``, null for the root
    * ``n_convs``: members; ``n_children``; ``n_leaves``: nodes without children in its subtree, itself included
    * ``saved_tokens``: what a cache of common beginnings saves in its subtree: for each node the UTF-8 bytes of its last text, for every member but one
    * ``ends_sha256``: SHA-256 of the ids of the members that end here, in rising order and joined by commas

    Conversations without turns end at the root. Rows without ``conv_id`` are left out; rows that repeat one count as
    conversations of their own. An empty table has no nodes. Turns are told apart by 64-bit hashes.
    A conversation's turn ids have to fit into a task's memory, at 16 bytes a turn; the number of conversations in a node doesn't matter.
    """
    rows = sequences.filter("conv_id IS NOT NULL").select(F.col("conv_id").cast("bigint").alias("conv_id"), "turn_ids", "turn_bytes")
    rows = rows.withColumn("key", F.xxhash64("turn_ids"))
    ids = rows.select("key", "conv_id").repartition("key").sortWithinPartitions("key", "conv_id")
    members = ids.mapInArrow(_members, "key bigint, conv_id bigint, n_convs bigint, ends string")
    texts = rows.groupBy("key").agg(F.first("turn_ids").alias("turn_ids"), F.first("turn_bytes").alias("turn_bytes"))
    distinct = saved(texts.join(members, "key").drop("key"), "distinct-conversations")
    nodes = saved(distinct.repartitionByRange("turn_ids").sortWithinPartitions("turn_ids").mapInArrow(_shards, _NODES_SCHEMA), "trie-nodes")
    edges = saved(_recombined(nodes.filter("ancestors IS NOT NULL")), "trie-edges")
    columns = ["node", "conv_id", "depth", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256", "parent_conv_id"]
    found = nodes.filter("ancestors IS NULL").unionByName(edges, allowMissingColumns=True)
    found = found.select(*columns, F.when(F.col("parent_is_edge"), F.col("parent")).alias("parent"))
    parents = edges.select(F.col("node").alias("edge"), F.col("conv_id").alias("edge_conv_id"))
    joined = directory_join(found, parents, "parent", "edge", "left", ["node"])
    return joined.select(
        "conv_id",
        "depth",
        F.coalesce("edge_conv_id", "parent_conv_id").alias("parent_conv_id"),
        "n_convs",
        "n_children",
        "n_leaves",
        "saved_tokens",
        F.coalesce("ends_sha256", F.lit(_NO_ENDS)).alias("ends_sha256"),
    )

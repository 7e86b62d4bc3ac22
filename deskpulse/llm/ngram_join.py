"""Near-duplicate documents by an exact Jaccard join over five-word shingles.

The Jaccard distance is a metric, so distances to pivots tell which documents
can be close to each other. Nearly all documents of a large corpus are at the
greatest possible distance from any given pivot, though, so pivots drawn at
random would put every document into every region. Pivots are therefore chosen
by rare shingles: documents close enough to link always share one (see
``near_sets``). No link between different components is lost.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deskpulse.llm.components import component_roots
from deskpulse.llm.near_sets import prefix_length, similar_pairs
from deskpulse.llm.rarity import rare_first, shingle_levels
from deskpulse.llm.selection import only, without
from deskpulse.llm.storage import saved
from deskpulse.llm.words import fingerprint, list_column, shingle_sets, text_slices

SIMILAR_PERCENT = 75
_LAST = (1 << 63) - 1


def _describe(levels: np.ndarray, percent: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch):
                sets = shingle_sets(part.column("text"))
                columns = {
                    "doc_id": part.column("doc_id"),
                    "text_key": part.column("text_key"),
                    "node": pa.array([fingerprint(s) if len(s) else None for s in sets], pa.int64()),
                    "n": pa.array([len(s) for s in sets], pa.int64()),
                    "prefix": list_column([rare_first(s, levels, prefix_length(len(s), percent) if len(s) else 0) for s in sets]),
                }
                yield pa.RecordBatch.from_pydict(columns)

    return describe


def with_components(docs: DataFrame, percent: int = SIMILAR_PERCENT) -> DataFrame:
    """One row ``(doc_id, text_key, n_shingles, component_id, is_first)`` for each row of ``docs``.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored.
    ``n_shingles`` counts distinct five-word shingles of the whole text (A-Z
    folded; words are runs of anything but ASCII white space). A text with fewer
    words is one shingle of all its words. Two documents link when their sets
    have a Jaccard similarity of ``percent`` % or more, and ``component_id`` is the
    smallest ``doc_id`` that links reach, and ``is_first`` marks the document that
    has it. ``text_key`` (``xxhash64(text)``) tells rows with a repeated ``doc_id`` apart.

    Null, empty and blank texts have no shingles and link with nothing. Equal texts
    always link, under whatever id. Null ids take part, but are a component's id
    only where it has no other. An empty table gives an empty result.
    """
    texts = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.xxhash64("text").alias("text_key"), "text")
    levels = shingle_levels(texts)
    schema = "doc_id bigint, text_key bigint, node bigint, n bigint, prefix array<bigint>"
    described = saved(texts.mapInArrow(_describe(levels, percent), schema), "shingle-prefixes")
    rows = described.select("doc_id", "text_key", "node", "n")
    sets = described.filter("node IS NOT NULL").groupBy("node").agg(F.first("n").alias("n"), F.first("prefix").alias("prefix"))

    def fetch(regions: DataFrame) -> DataFrame:
        # One document of each distinct set is read again.
        place = F.coalesce("doc_id", F.lit(_LAST)).alias("place")
        source = rows.filter("node IS NOT NULL").groupBy("node").agg(F.min(F.struct("text_key", place)).alias("one"))
        wanted = source.join(regions, "node").select("one.*", "node", "regions")
        key = ["text_key", "place"]
        found = texts.select("text_key", place, "text").join(wanted, key).dropDuplicates(key)
        return found.select("node", "regions", "text", F.lit(0).alias("o1"), F.lit(0).alias("o2"))

    roots = component_roots(similar_pairs(sets, fetch, percent, transitive=True))
    rooted = rows.join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
    place = F.struct(F.coalesce("doc_id", F.lit(_LAST)).alias("id"), "text_key")
    first = rooted.filter("root IS NOT NULL").groupBy("root").agg(F.min(place).alias("first"), F.count(F.lit(1)).alias("members"))
    joined = rooted.join(first.filter("members > 1").select("root", "first"), "root", "left")
    # A first id that stands for null is one in a component without any id.
    return joined.select(
        "doc_id",
        "text_key",
        F.col("n").alias("n_shingles"),
        F.when(F.col("first").isNull(), F.col("doc_id")).when(F.col("first.id") != _LAST, F.col("first.id")).alias("component_id"),
        (F.col("first").isNull() | (F.col("first") == place)).alias("is_first"),
    )


def one_per_group(docs: DataFrame, percent: int = SIMILAR_PERCENT) -> DataFrame:
    """``docs`` with one document of each component: the one with the smallest id.

    Documents without any word link with nothing and all stay. Of rows that repeat
    id and text, one stays.
    """
    found = saved(with_components(docs, percent), "components-of-documents")
    kept = without(docs, found.filter(~F.col("is_first")))
    repeated = found.filter("is_first AND n_shingles > 0").groupBy("doc_id", "text_key").count().filter("count > 1")
    return without(kept, repeated).unionByName(only(kept, repeated).dropDuplicates(["doc_id", "text"]))

"""How common shingles are in a whole corpus, in a table of fixed size.

Exact set joins may order their tokens in any way, as long as it is the same
everywhere; rare tokens first keeps the join's groups small. Counts are kept
per slot (the top bits of a hash), so the table has the same size for any
corpus, and a passage repeated across many documents still stands out.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deskpulse.llm.words import SHINGLE_WORDS, hash_words, shingles

SLOT_BITS = 20
BLOCKS = 256
_SHIFT = np.uint64(64 - SLOT_BITS)
_BLOCK_SLOTS = (1 << SLOT_BITS) // BLOCKS


def _count_slots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(1 << SLOT_BITS, np.int64)
    for batch in batches:
        runs = shingles(hash_words(batch.column(0))[0], SHINGLE_WORDS)
        counts += np.bincount((runs >> _SHIFT).astype(np.int64), minlength=len(counts))
    # Each block takes as few bytes a slot as its largest count needs, often one.
    blocks = [b.astype(np.min_scalar_type(b.max())).tobytes() for b in counts.reshape(BLOCKS, _BLOCK_SLOTS)]
    yield pa.RecordBatch.from_arrays([pa.array(range(BLOCKS), pa.int32()), pa.array(blocks, pa.binary())], ["block", "counts"])


def _sum_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    sums: dict[int, np.ndarray] = {}
    for batch in batches:
        for block, counts in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
            part = np.frombuffer(counts.as_buffer(), f"u{counts.as_buffer().size // _BLOCK_SLOTS}")
            sums[block] = sums.get(block, 0) + part.astype(np.int64)
    levels = [np.minimum(np.log2(1.0 + s) * 6, 255).astype(np.uint8).tobytes() for s in sums.values()]
    yield pa.RecordBatch.from_arrays([pa.array(sums, pa.int32()), pa.array(levels, pa.binary())], ["block", "levels"])


def shingle_levels(docs: DataFrame) -> np.ndarray:
    """For each slot a level from 0 to 255 that rises with the number of shingles of all texts in it.

    Every document counts. The driver gets one byte a slot (1 MB) for any corpus.
    """
    counted = docs.select("text").mapInArrow(_count_slots, "block int, counts binary")
    rows = counted.repartition(F.col("block")).mapInArrow(_sum_blocks, "block int, levels binary").collect()
    table = np.zeros((BLOCKS, _BLOCK_SLOTS), np.uint8)
    for row in rows:
        table[row["block"]] = np.frombuffer(row["levels"], np.uint8)
    return table.reshape(-1)


def rarity_order(found: np.ndarray, levels: np.ndarray) -> np.ndarray:
    """Values that sort hashes in the corpus-wide order: rare ones first, then by value."""
    level = levels[(found >> _SHIFT).astype(np.int64)].astype(np.uint64)
    return (level << np.uint64(56)) | (found >> np.uint64(8))


def rare_first(found: np.ndarray, levels: np.ndarray, n: int) -> np.ndarray:
    """The first ``n`` hashes of a set in the corpus-wide order."""
    return found[np.argsort(rarity_order(found, levels), kind="stable")[:n]]

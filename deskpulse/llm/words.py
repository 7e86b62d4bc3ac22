"""Word and shingle hashes of whole Arrow batches of text, computed with numpy inside Spark tasks.

Words are maximal runs of bytes other than the six ASCII white-space
characters. A text is never cut short: batches are hashed in pieces of about a
megabyte that end between words, so memory stays bounded for any text length.
Hashes have 64 bits and depend on nothing but the word, so every task, retry
and session computes the same ones.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

PIECE_BYTES = 1 << 20
SLICE_BYTES = 4 << 20
SHINGLE_WORDS = 5

_BASE = 0x9E3779B97F4A7C15 | 3
_INVERSE = pow(_BASE, -1, 1 << 64)
_IS_SPACE = np.zeros(256, bool)
_IS_SPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True
_CODES = np.random.default_rng(20240229).integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_LOWER_CODES = _CODES.copy()
_LOWER_CODES[ord("A") : ord("Z") + 1] = _CODES[ord("a") : ord("z") + 1]
_PLACES = np.random.default_rng(20240301).integers(1, 1 << 63, 64, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_powers: dict[int, np.ndarray] = {}


def mix(h: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values one to one, so that their order and low bits look random."""
    h = h ^ (h >> np.uint64(30))
    h = h * np.uint64(0xBF58476D1CE4E5B9)
    h = h ^ (h >> np.uint64(27))
    h = h * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def _power_table(base: int, n: int) -> np.ndarray:
    table = _powers.get(base)
    if table is None or len(table) < n:
        factors = np.full(max(n, PIECE_BYTES + 1), base, np.uint64)
        factors[0] = 1
        table = _powers[base] = np.multiply.accumulate(factors)
    return table[:n]


def text_slices(batch: pa.RecordBatch, texts: str = "text") -> Iterator[pa.RecordBatch]:
    """The batch in slices of a few megabytes of text (one text at least), to bound a task's memory."""
    sizes = np.array([s or 0 for s in pc.binary_length(batch.column(texts)).to_pylist()], np.int64)
    part = np.cumsum(sizes) // SLICE_BYTES
    cuts = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), batch.num_rows]
    for a, b in zip(cuts[:-1], cuts[1:], strict=True):
        if b > a:
            yield batch.slice(a, b - a)


def list_column(arrays: list[np.ndarray]) -> pa.Array:
    """Hash arrays as one Arrow column of ``array<bigint>``."""
    offsets = np.concatenate([[0], np.cumsum([len(a) for a in arrays])]).astype(np.int32)
    values = np.concatenate([np.zeros(0, np.uint64), *arrays]).view(np.int64)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(values))


def flat_text(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts end to end, and where each text starts (one more offset at the end)."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    flat = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return flat[offsets[0] : offsets[-1]], offsets - offsets[0]


def _piece_end(flat: np.ndarray, offsets: np.ndarray, start: int) -> int:
    """An end for the piece from ``start`` that splits no word."""
    size = PIECE_BYTES
    while start + size < len(flat):
        text_start = offsets[np.searchsorted(offsets, start + size, "right") - 1]
        if text_start > start:
            return int(text_start)
        spaces = np.flatnonzero(_IS_SPACE[flat[start : start + size]])
        if len(spaces):
            return start + int(spaces[-1]) + 1
        size *= 2
    return len(flat)


def hash_words(texts: pa.Array, lower: bool = True) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the words of all texts, and bounds: text ``i`` has words ``bounds[i]:bounds[i + 1]``.

    ``lower`` folds A-Z to a-z. Null and blank texts have no words.
    """
    flat, offsets = flat_text(texts)
    codes = _LOWER_CODES if lower else _CODES
    hashes, positions = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
    start = 0
    while start < len(flat):
        end = _piece_end(flat, offsets, start)
        piece = flat[start:end]
        inner = offsets[np.searchsorted(offsets, start, "right") : np.searchsorted(offsets, end, "left")] - start
        word = ~_IS_SPACE[piece]
        first, last = word.copy(), word.copy()
        first[1:] &= ~word[:-1]
        last[:-1] &= ~word[1:]
        first[inner] = word[inner]
        last[inner - 1] = word[inner - 1]
        begins, ends = np.flatnonzero(first), np.flatnonzero(last) + 1
        sums = np.zeros(len(piece) + 1, np.uint64)
        np.cumsum(codes[piece] * _power_table(_BASE, len(piece)), out=sums[1:])
        hashes.append(mix((sums[ends] - sums[begins]) * _power_table(_INVERSE, len(piece))[begins]))
        positions.append(begins + start)
        start = end
    return np.concatenate(hashes), np.searchsorted(np.concatenate(positions), offsets, "left")


def shingles(words: np.ndarray, width: int = SHINGLE_WORDS) -> np.ndarray:
    """Hashes of all runs of ``width`` words; run ``i`` starts at word ``i``, whatever text it belongs to."""
    runs = np.zeros(max(0, len(words) - width + 1), np.uint64)
    for i in range(width if len(runs) else 0):
        runs += words[i : i + len(runs)] * _PLACES[i]
    return mix(runs)


def whole_shingles(words: np.ndarray, begins: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """For each text of fewer than ``SHINGLE_WORDS`` words, given by first word and count, one shingle of all its words."""
    sums = counts.astype(np.uint64)
    for i in range(SHINGLE_WORDS - 1):
        more = counts > i
        sums[more] += words[begins[more] + i] * _PLACES[i]
    return mix(sums)


def shingle_sets(texts: pa.Array, width: int = SHINGLE_WORDS, short: bool = True) -> list[np.ndarray]:
    """For each text the sorted distinct hashes of its ``width``-word shingles, A-Z folded.

    A text of fewer words is one shingle of all its words if ``short``, else its
    set is empty, as is that of a text without words.
    """
    words, bounds = hash_words(texts)
    runs = shingles(words, width)
    sets = []
    for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True):
        if b - a >= width:
            found = np.sort(runs[a : b - width + 1])
            new = np.ones(len(found), bool)
            np.not_equal(found[1:], found[:-1], out=new[1:])
            sets.append(found[new])
        elif b > a and short:
            sets.append(mix((words[a:b] * _PLACES[: b - a]).sum(dtype=np.uint64, keepdims=True) + np.uint64(b - a)))
        else:
            sets.append(runs[:0])
    return sets


def fingerprint(found: np.ndarray) -> int:
    """One signed 64-bit value for a whole set of hashes."""
    return int(mix(mix(found + np.uint64(len(found))).sum(dtype=np.uint64, keepdims=True)).view(np.int64)[0])


def count_words(texts: pa.Array) -> np.ndarray:
    """How many words each text has."""
    flat, offsets = flat_text(texts)
    counts = np.zeros(len(offsets) - 1, np.int64)
    for i in range(0, len(counts), 1000):
        some = offsets[i : i + 1001]
        word = np.zeros(some[-1] - some[0] + 1, bool)  # one more place, so that each text has one
        word[1:] = ~_IS_SPACE[flat[some[0] : some[-1]]]
        first = word[1:] & ~word[:-1]
        inner = some[:-1][np.diff(some) > 0] - some[0]
        first[inner] = word[1:][inner]
        counts[i : i + 1000] = np.diff(np.concatenate([[0], np.cumsum(first)])[some - some[0]])
    return counts

"""Language identification with a string kernel.

Two texts are as alike as the sets of n-grams (two to four bytes) they have in
common: the blended-spectrum presence kernel. Nyström landmarks turn it into
features, and ridge regression learns one function per language on them.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deskpulse.llm.sampling import is_held_out, sample_groups
from deskpulse.llm.words import flat_text, text_slices

MAX_LABELLED = 6000
LEAST_LABELLED = 100
LANDMARKS = 400
RIDGE = 1e-3
NGRAMS = (2, 3, 4)
SLOTS = 1 << 13
UNKNOWN = "und"
_ROWS = 256
_FOLD = np.arange(256, dtype=np.uint32)
_FOLD[ord("A") : ord("Z") + 1] += 32


def presence(texts: pa.Array) -> np.ndarray:
    """Which of ``SLOTS`` hashed n-grams each text has, one row a text."""
    flat, offsets = flat_text(texts)
    codes = _FOLD[flat]
    out = np.zeros((len(offsets) - 1, SLOTS), bool)
    owner = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
    gram = codes.copy()
    for n in range(2, max(NGRAMS) + 1):
        gram = gram[:-1] * np.uint32(257) + codes[n - 1 :]
        if n in NGRAMS and len(gram):
            slot = ((gram * np.uint32(2654435761)) ^ np.uint32(n * 40503)) >> np.uint32(32 - SLOTS.bit_length() + 1)
            inside = owner[: len(gram)] == owner[n - 1 :]
            out[owner[: len(gram)][inside], slot[inside]] = True
    return out


def _unit_rows(present: np.ndarray) -> np.ndarray:
    """Rows of length 1 (zero for an empty text), whose products are the kernel."""
    return present / np.maximum(np.sqrt(present.sum(axis=1, keepdims=True, dtype=np.float32)), 1)


def _pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in text_slices(batch):
            packed = [np.packbits(row).tobytes() for i in range(0, part.num_rows, _ROWS) for row in presence(part.column("text")[i : i + _ROWS])]
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), part.column("lang"), pa.array(packed, pa.binary())], ["doc_id", "lang", "packed"])


@dataclass(frozen=True)
class LanguageModel:
    """``weights`` folds landmarks, kernel normalisation and regression into one matrix, slots by languages."""

    languages: list[str]
    weights: np.ndarray

    def predict(self, texts: pa.Array) -> tuple[list[str], np.ndarray]:
        found = [np.zeros((0, len(self.languages)), np.float32)]
        for i in range(0, len(texts), _ROWS):
            found.append(_unit_rows(presence(texts[i : i + _ROWS])) @ self.weights)
        values = np.concatenate(found)
        best = values.argmax(axis=1) if len(values) else np.zeros(0, int)
        score = np.clip((values.max(axis=1, initial=-1) + 1) / 2, 0, 1)
        return [self.languages[b] for b in best], score


def fit(packed: np.ndarray, languages: list[str], landmarks: int = LANDMARKS, ridge: float = RIDGE) -> LanguageModel:
    """Fit one-versus-rest kernel ridge regression; every so-many-th text is a landmark.

    ``packed`` has the n-gram presence of each text, eight slots a byte.
    """
    names = sorted(set(languages))
    # Landmarks are spread evenly over the languages, however rare one is.
    by_language = [np.flatnonzero(np.array(languages) == name) for name in names]
    chosen = np.concatenate([mine[np.linspace(0, len(mine) - 1, min(len(mine), max(1, landmarks // len(names)))).astype(int)] for mine in by_language])
    marks = _unit_rows(np.unpackbits(packed[np.unique(chosen)], axis=1))
    values, vectors = np.linalg.eigh((marks @ marks.T).astype(np.float64))
    keep = values > 1e-6 * values.max(initial=1e-12)
    to_features = marks.T @ (vectors[:, keep] / np.sqrt(values[keep]))
    blocks = [packed[i : i + _ROWS] for i in range(0, len(packed), _ROWS)]
    features = np.concatenate([_unit_rows(np.unpackbits(block, axis=1)) @ to_features for block in blocks])
    target = np.where(np.array(languages)[:, None] == np.array(names)[None, :], 1.0, -1.0)
    size = np.array([1 / max(len(mine), 1) for mine in by_language])[np.searchsorted(names, languages)][:, None]
    left = features.T @ (features * size) + ridge * np.eye(features.shape[1])
    return LanguageModel(names, (to_features @ np.linalg.solve(left, features.T @ (target * size))).astype(np.float32))


def _predict(model: LanguageModel) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch):
                language, score = model.predict(part.column("text"))
                columns = [part.column("doc_id"), part.column("letters"), pa.array(language, pa.string()), pa.array(score.astype(np.float64))]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "letters", "language", "score"])

    return predict


def identify_languages(docs: DataFrame, max_labelled: int = MAX_LABELLED, seed: int = 0) -> DataFrame:
    """``(doc_id, held_out, lang_pred, score)`` for each row of ``docs`` (``doc_id, text, lang``).

    Learns from about ``max_labelled`` documents with a language outside the
    held-out fold, chosen by a hash of their ids: as many of each language, and at least ``LEAST_LABELLED`` where there are
    so many, so that a rare one is learnt too. Predicts from the whole text alone.
    Texts that are null or without letters are ``und`` with score 0, as are all texts
    if no row has a language. Rows without an id are predicted and never learnt from.
    """
    docs = docs.withColumn("doc_id", F.col("doc_id").cast("bigint"))
    labelled = docs.filter("lang IS NOT NULL AND text IS NOT NULL AND doc_id IS NOT NULL").filter(~is_held_out(F.col("doc_id")))
    rows = labelled.join(F.broadcast(sample_groups(labelled.select("doc_id", "lang"), "lang", max_labelled, LEAST_LABELLED, seed)), "doc_id").select("doc_id", "text", "lang")
    rows = rows.mapInArrow(_pack, "doc_id bigint, lang string, packed binary").toArrow().sort_by("doc_id")
    letters = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))
    if not rows.num_rows:
        return docs.select("doc_id", is_held_out(F.col("doc_id")).alias("held_out"), F.lit(UNKNOWN).alias("lang_pred"), F.lit(0.0).alias("score"))
    packed = np.frombuffer(b"".join(rows.column("packed").to_pylist()), np.uint8).reshape(-1, SLOTS // 8)
    model = fit(packed, rows.column("lang").to_pylist())
    found = docs.select("doc_id", letters.alias("letters"), "text").mapInArrow(_predict(model), "doc_id bigint, letters boolean, language string, score double")
    return found.select(
        "doc_id",
        is_held_out(F.col("doc_id")).alias("held_out"),
        F.when(F.col("letters"), F.col("language")).otherwise(UNKNOWN).alias("lang_pred"),
        F.when(F.col("letters"), F.col("score")).otherwise(0.0).alias("score"),
    )

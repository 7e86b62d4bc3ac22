"""A quality classifier that learns from good documents and unlabelled ones, without any bad examples.

Positive-unlabelled learning: with the share of good documents in the web text
(the class prior) known, the risk on bad documents can be computed from
unlabelled and good ones. Where that estimate turns negative the model has begun
to memorise, and the step is taken back (non-negative risk).
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deskpulse.llm.sampling import is_held_out, sample_ids
from deskpulse.llm.words import flat_text, hash_words, text_slices

MAX_POSITIVE = 6000
MAX_UNLABELLED = 12000
THRESHOLD = 0.7

# Kinds of bytes: each ASCII punctuation mark is its own, letters and digits share a few.
_KIND = np.zeros(256, np.int64)
for _n, _c in enumerate(b"!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~", start=7):
    _KIND[_c] = _n
_KIND[ord("a") : ord("z") + 1], _KIND[ord("A") : ord("Z") + 1], _KIND[ord("0") : ord("9") + 1] = 1, 2, 3
_KIND[0x20], _KIND[0x0A], _KIND[0x80:] = 4, 5, 6
_KINDS = 39
N_FEATURES = _KINDS * _KINDS + 4


def text_features(texts: pa.Array) -> np.ndarray:
    """One row of features per text: how often each pair of byte kinds occurs, and how much its words repeat."""
    flat, offsets = flat_text(texts)
    words, bounds = hash_words(texts)
    out = np.zeros((len(offsets) - 1, N_FEATURES), np.float32)
    for i, (a, b) in enumerate(zip(offsets[:-1].tolist(), offsets[1:].tolist(), strict=True)):
        kinds = _KIND[flat[a:b]]
        n = bounds[i + 1] - bounds[i]
        if n:
            pairs = np.bincount(kinds[:-1] * _KINDS + kinds[1:], minlength=_KINDS * _KINDS)
            out[i, :-4] = np.sqrt(pairs / max(b - a - 1, 1))
            mine = words[bounds[i] : bounds[i + 1]]
            following = np.sort(mine[1:] * np.uint64(3) + mine[:-1])
            out[i, -4] = len(np.unique(mine)) / n**0.8
            out[i, -3] = np.count_nonzero(following[1:] == following[:-1]) / n
            out[i, -2] = np.log1p(n) / 10
        out[i, -1] = 1
    return out


@dataclass(frozen=True)
class QualityModel:
    weights: np.ndarray
    prior: float

    def score(self, features: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(features @ self.weights, -30, 30)))


def _minimise(good: np.ndarray, mixed: np.ndarray, prior: float, steps: int) -> np.ndarray:
    """Adam on the sigmoid loss. With ``prior`` 0 the mixed rows simply count as bad."""
    w, m, v = np.zeros(good.shape[1], good.dtype), 0.0, 0.0
    for step in range(1, steps + 1):
        p, u = 1 / (1 + np.exp(-np.clip(good @ w, -30, 30))), 1 / (1 + np.exp(-np.clip(mixed @ w, -30, 30)))
        as_good = -(good.T @ (p * (1 - p))) / len(good)
        as_bad = (mixed.T @ (u * (1 - u))) / len(mixed) - prior * (good.T @ (p * (1 - p))) / len(good)
        bad_risk = u.mean() - prior * p.mean()
        gradient = (prior or 1.0) * as_good + as_bad if bad_risk >= 0 else -as_bad
        gradient = gradient + 1e-5 * w
        m, v = 0.9 * m + 0.1 * gradient, 0.999 * v + 0.001 * gradient**2
        w = w - 0.05 * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.999**step)) + 1e-8)
    return w


def estimate_prior(good: np.ndarray, mixed: np.ndarray, steps: int = 200) -> float:
    """The share of good rows among the mixed ones.

    Any region of feature space holds at least ``prior`` times as large a share of
    the mixed rows as of the good ones. The smallest such ratio, over regions of
    high scores of a plain classifier, is the estimate.
    """
    w = _minimise(good, mixed, 0.0, steps)
    edges = np.quantile(good @ w, np.linspace(0.02, 0.9, 45))
    in_good = np.array([(good @ w >= e).mean() for e in edges])
    in_mixed = np.array([(mixed @ w >= e).mean() for e in edges])
    return float(np.clip((in_mixed / in_good).min(), 0.05, 0.99))


def fit(good: np.ndarray, mixed: np.ndarray, steps: int = 600) -> QualityModel:
    """Fit on features of trusted good documents and of unlabelled ones."""
    prior = estimate_prior(good, mixed)
    return QualityModel(_minimise(good, mixed, prior, steps), prior)


def _features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Features without their zeros, which are most of them: the places of the others, and their values."""
    for batch in batches:
        for part in text_slices(batch):
            rows = text_features(part.column("text"))
            places = [np.flatnonzero(row).astype(np.uint16) for row in rows]
            values = [row[at].tobytes() for row, at in zip(rows, places, strict=True)]
            columns = [part.column("good"), pa.array([at.tobytes() for at in places], pa.binary()), pa.array(values, pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, ["good", "places", "values"])


def _matrix(found: pa.Table) -> np.ndarray:
    rows = np.zeros((found.num_rows, N_FEATURES), np.float32)
    for row, places, values in zip(rows, found.column("places"), found.column("values"), strict=True):
        row[np.frombuffer(places.as_buffer(), np.uint16)] = np.frombuffer(values.as_buffer(), np.float32)
    return rows


def _score(model: QualityModel) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch):
                scores = model.score(text_features(part.column("text"))).astype(np.float64)
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(scores)], ["doc_id", "score"])

    return score


def train(docs: DataFrame, trusted: DataFrame, max_positive: int = MAX_POSITIVE, max_unlabelled: int = MAX_UNLABELLED, seed: int = 0) -> QualityModel:
    """Fit on samples of ``trusted`` ids of good documents and of all other rows of ``docs``.

    The samples are bounded by ``max_positive`` and ``max_unlabelled`` documents, chosen by a hash of their ids.
    """
    good = sample_ids(trusted, max_positive, seed).withColumn("good", F.lit(True))
    mixed = sample_ids(docs.filter("doc_id IS NOT NULL"), max_unlabelled, seed + 1).withColumn("good", F.lit(False))
    rows = docs.select("doc_id", "text").join(F.broadcast(good.union(mixed)), "doc_id").select("good", "text")
    found = rows.mapInArrow(_features, "good boolean, places binary, values binary").toArrow()
    good, mixed = _matrix(found.filter(found.column("good"))), _matrix(found.filter(pc.invert(found.column("good"))))
    if not len(good) or not len(mixed):
        return QualityModel(np.zeros(N_FEATURES, np.float32), 0.5)
    return fit(good, mixed)


def score_quality(docs: DataFrame, labels: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """``(doc_id, held_out, score, predicted)`` for each row of ``docs`` (``doc_id, text``).

    Learns from the ids with ``quality`` 1 in ``labels`` and from unlabelled text,
    both outside the held-out fold. The whole text is scored, and nothing else of a
    row. Null and empty texts get the score of a text without words; rows without an
    id are scored and never learnt from. Without labels all scores are 0.5.
    """
    docs, labels = (df.withColumn("doc_id", F.col("doc_id").cast("bigint")) for df in (docs, labels))
    learn = docs.filter(~is_held_out(F.col("doc_id")))
    trusted = labels.filter((F.col("quality") == 1) & ~is_held_out(F.col("doc_id")))
    model = train(learn, trusted)
    scored = docs.select("doc_id", "text").mapInArrow(_score(model), "doc_id bigint, score double")
    return scored.select("doc_id", is_held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= threshold).cast("int").alias("predicted"))

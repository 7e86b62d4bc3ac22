"""Near vectors, whitening and the conversation trie on small made-up tables, against brute force."""

from collections import defaultdict
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pytest

from deskpulse.llm import prefix_trie, vector_dedup
from deskpulse.llm.prefix_trie import turn_sequences
from deskpulse.llm.vector_dedup import link_vectors, passes_for
from deskpulse.llm.whitening import eigenvectors, whiten

VECTORS = "vec_id bigint, embedding array<float>, label int, node string, place int"


def near(rng, centre, spread):
    x = centre + rng.normal(size=len(centre)) * spread / np.sqrt(len(centre))
    return [float(v) for v in x.astype(np.float32)]


@pytest.fixture(scope="module")
def vectors():
    """Groups of near copies around random centres, exact copies, and odd rows. Two columns clash with inner names."""
    rng = np.random.default_rng(3)
    rows = []
    for group in range(40):
        centre = rng.normal(size=16)
        centre /= np.linalg.norm(centre)
        rows += [(near(rng, centre, 0.05 + 0.1 * (group % 3)), group % 3) for _ in range(1 + group % 9)]
    rows += [rows[7]] * 30 + [(rows[7][0], 9), (rows[7][0], None)]
    rows += [([2 * x for x in rows[7][0]], rows[7][1])]
    rows += [(None, 1), ([], 1), ([0.0] * 16, 1), ([float("nan")] * 16, 1), ([None] + [1.0] * 15, 1), ([float("inf")] * 16, 1), ([1.0, 2.0], 1)]
    ids = rng.permutation(len(rows)).tolist()
    return [(i, v, label, "n", 1) for i, (v, label) in zip(ids, rows, strict=True)]


def brute_force_links(rows, least=0.98):
    """``vec_id -> (n_links, component_id)`` from all pairs."""
    usable = [(i, np.array(v, float), label) for i, v, label, *_ in rows if v and label is not None and None not in v]
    usable = [(i, v / np.linalg.norm(v), label) for i, v, label in usable if np.isfinite(v).all() and v.any()]
    links = defaultdict(set)
    for a, x, k in usable:
        links[a] = {b for b, y, m in usable if a != b and k == m and len(x) == len(y) and x @ y >= least}
    found = {}
    for i, *_ in rows:
        seen, todo = {i}, [i]
        while todo:
            new = links[todo.pop()] - seen
            seen |= new
            todo += new
        found[i] = (len(links[i]), min(seen))
    return found


@pytest.mark.parametrize(("window", "block"), [(128, 2048), (4, 8)])
def test_near_vectors_equal_brute_force(spark, vectors, monkeypatch, window, block):
    """Also where windows reach over blocks and components over tiles."""
    monkeypatch.setattr(vector_dedup, "WINDOW", window)
    monkeypatch.setattr(vector_dedup, "BLOCK", block)
    got = link_vectors(spark.createDataFrame(vectors, VECTORS)).collect()
    assert len(got) == len(vectors)
    assert {r.vec_id: (r.n_links, r.component_id) for r in got} == brute_force_links(vectors)
    assert all(r.kept == (r.vec_id == r.component_id) for r in got)


def test_near_vectors_with_repeated_and_null_ids(spark):
    v, w = [1.0, 2.0, 3.0], [-1.0, 2.0, 3.0]
    rows = [(5, v, 1, "", 0), (5, v, 1, "", 0), (None, v, 1, "", 0), (5, w, 1, "", 0), (None, w, 2, "", 0)]
    got = sorted(map(tuple, link_vectors(spark.createDataFrame(rows, VECTORS)).collect()), key=str)
    assert got == sorted([(5, 2, 5, True)] * 2 + [(None, 2, 5, False), (5, 0, 5, True), (None, 0, None, True)], key=str)
    assert link_vectors(spark.createDataFrame([], VECTORS)).collect() == []


def test_passes_grow_with_the_logarithm_of_the_table():
    assert passes_for(0) == passes_for(1000) <= passes_for(10**6) <= passes_for(10**9) < 40


SPECTRA = {
    "apart": np.linspace(1, 2, 40),
    "two clusters": np.repeat([1.0, 3.0], 20),
    "hardly apart": 1 + 1e-9 * np.arange(40),
    "few dimensions": np.r_[5, 5, 5 - 1e-12, 3, np.zeros(36)],
    "none": np.zeros(6),
}


@pytest.mark.parametrize("spectrum", SPECTRA)
def test_eigenvectors_are_exact_to_double_precision(spectrum):
    values = SPECTRA[spectrum]
    turn = np.linalg.qr(np.random.default_rng(2).normal(size=(len(values), len(values))))[0]
    a = (turn * values) @ turn.T
    a = (a + a.T) / 2
    found, x = eigenvectors(a)
    assert np.allclose(found, np.sort(values)[::-1], atol=1e-13)
    assert np.abs(x.T @ x - np.eye(len(a))).max() < 1e-13
    assert np.abs(a @ x - x * found).max() < 1e-13


def test_whitening_equals_one_in_memory(spark, vectors):
    got = whiten(spark.createDataFrame(vectors, VECTORS)).collect()
    usable = [(i, v) for i, v, *_ in vectors if v and len(v) == 16 and None not in v and np.isfinite(v).all()]
    steps = {i: np.floor(np.array(v) * 256).astype(int) for i, v in usable}
    fit = np.unique(list(steps.values()), axis=0)
    n, total = len(fit), fit.sum(axis=0)
    values, axes = np.linalg.eigh(np.cov(fit.T, bias=True))
    values, axes = values[::-1], axes[:, ::-1]
    assert sorted((r.vec_id, r.component) for r in got) == sorted((i, k) for i in steps for k in (1, 2, 3, 4))
    for k in range(4):
        rows = [r for r in got if r.component == k + 1]
        want = np.array([(steps[r.vec_id] - total / n) @ axes[:, k] for r in rows]) / np.sqrt(values[k])
        have = np.array([r.whitened for r in rows])
        assert min(np.abs(have - want).max(), np.abs(have + want).max()) < 1e-9
        assert all(r.explained == pytest.approx(values[k] / values.sum()) for r in rows)
    assert all(r.deviation == int(((n * steps[r.vec_id] - total) ** 2).sum()) and r.n == n and r.identity_error < 1e-9 for r in got)


def test_whitening_of_odd_tables(spark):
    kind = "vec_id string, embedding array<double>"
    assert whiten(spark.createDataFrame([], kind)).collect() == whiten(spark.createDataFrame([("a", None), ("b", [])], kind)).collect() == []
    same = whiten(spark.createDataFrame([("a", [1.0, -0.001]), ("a", [1.0, -0.001]), (None, [1.0, -0.001])], kind)).collect()
    assert [(r.n, r.deviation, r.whitened, r.explained) for r in same] == [(1, 0, None, None)] * 6
    huge = whiten(spark.createDataFrame([("a", [1e30, 0.0]), ("b", [-1e30, 1.0]), ("c", [0.5, 0.5])], kind)).collect()
    assert {r.deviation for r in huge if r.vec_id == "a"} == {(3 * (2**31 - 1) - 128) ** 2 + 384**2}


TURNS = "conv_id bigint, turn int, role string, text string, node bigint, depth string"


def brute_force_trie(conversations):
    members, children = defaultdict(list), defaultdict(set)
    for c, turns in conversations:
        for d in range(len(turns) + 1):
            members[turns[:d]].append((c, len(turns) == d))
            if d:
                children[turns[: d - 1]].add(turns[:d])
    rows = set()
    for path, found in members.items():
        below = [p for p in members if p[: len(path)] == path]
        saved = sum((len(members[p]) - 1) * len(p[-1][1].encode()) for p in below if p)
        ends = ",".join(str(c) for c, here in sorted(found) if here)
        parent = min(members[path[:-1]])[0] if path else None
        leaves = sum(not children.get(p) for p in below)
        rows.add((min(found)[0], len(path), parent, len(found), len(children.get(path, ())), leaves, saved, sha256(ends.encode()).hexdigest()))
    return rows


@pytest.mark.parametrize(("rows_in_batch", "cells"), [(10_000, 1 << 20), (3, 1 << 20), (10_000, 8)])
def test_trie_equals_brute_force(spark, monkeypatch, rows_in_batch, cells):
    """Also where nearly every node reaches over shards. The dialogues are made up for the test."""
    monkeypatch.setattr(prefix_trie, "MAX_CELLS", cells)
    rng = np.random.default_rng(4)
    turns = [("user", "hi"), ("assistant", "hello, é"), ("", ""), ("user", "x" * 50)]
    talks = {c: tuple(turns[i] for i in rng.integers(0, 4, rng.integers(1, 7))) for c in range(80)}
    talks |= {c: talks[3] for c in range(80, 120)} | {120: tuple(turns[i % 4] for i in range(300))}
    rows = [(c, i or None, role or None, text or None, 1, "d") for c, talk in talks.items() for i, (role, text) in enumerate(talk)]
    rows.append((None, 1, "user", "lost", 1, "d"))
    rng.shuffle(rows)
    rows = [tuple(None if v is None else int(v) if k in (0, 1, 4) else str(v) for k, v in enumerate(r)) for r in rows]
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", rows_in_batch)
    try:
        sequences = turn_sequences(spark.createDataFrame(rows, TURNS))
        silent = spark.createDataFrame([(500, [], []), (501, [], [])], sequences.schema)
        got = prefix_trie.prefix_trie(sequences.union(silent)).collect()
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    want = brute_force_trie([*talks.items(), (500, ()), (501, ())])
    assert len(got) == len(want)
    assert set(map(tuple, got)) == want


def test_trie_of_an_empty_table(spark):
    assert prefix_trie.prefix_trie(turn_sequences(spark.createDataFrame([], TURNS))).collect() == []


def test_ids_of_one_sequence_hash_alike_over_batches():
    batches = [pa.RecordBatch.from_pydict({"key": [1, 1], "conv_id": [3, 5]}), pa.RecordBatch.from_pydict({"key": [1, 2], "conv_id": [8, 4]})]
    rows = [r for b in prefix_trie._members(iter(batches)) for r in b.to_pylist()]
    assert rows == [
        {"key": 1, "conv_id": 3, "n_convs": 3, "ends": sha256(b"3,5,8").hexdigest()},
        {"key": 2, "conv_id": 4, "n_convs": 1, "ends": sha256(b"4").hexdigest()},
    ]

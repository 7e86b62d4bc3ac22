"""The corpus operators on small made-up texts, against brute-force versions and with odd rows."""

import hashlib
import random
import re
from collections import Counter
from math import log

import numpy as np
import pyarrow as pa
import pytest

from deskpulse.llm import lm_scoring, near_sets
from deskpulse.llm.chat_format import rotate_perspectives
from deskpulse.llm.decontamination import contained_items
from deskpulse.llm.language_id import identify_languages
from deskpulse.llm.line_dedup import remove_repeated_lines
from deskpulse.llm.lm_scoring import cross_entropy_difference
from deskpulse.llm.mixing import mix_sources, permute, shard_draws, share_out
from deskpulse.llm.ngram_join import one_per_group, with_components
from deskpulse.llm.quality_classifier import score_quality
from deskpulse.llm.quality_rules import judge
from deskpulse.llm.warc import read_records, write_archives
from deskpulse.llm.words import PIECE_BYTES, count_words, hash_words
from deskpulse.session import run_folder

SCHEMA = "doc_id bigint, text string, lang string, source string, text_key string, node int"


def sentence(rng, n, letters="abcdefgh"):
    return " ".join("".join(rng.choices(letters, k=rng.randint(2, 6))) for _ in range(n))


@pytest.fixture(scope="module")
def rows():
    """Unrelated texts, near copies at many distances, exact copies, and odd rows. Two columns clash with inner names."""
    rng = random.Random(5)
    texts = [sentence(rng, 80) for _ in range(25)]
    base = sentence(rng, 120).split()
    for edits in range(24):
        copy = list(base)
        for i in rng.sample(range(120), edits % 8):
            copy[i] = sentence(rng, 1)
        texts.append(" ".join(copy))
    texts += [texts[0], texts[0].upper(), "one two", "one two", "", None, "  \n\t ", "x" * 3000, sentence(rng, 20_000)]
    found = [(i, t, ("en", "fr")[i % 2], ("a", "b", None)[i % 3], "k", 7) for i, t in enumerate(texts)]
    return [*found, found[3], (None, texts[1], None, None, None, None), (4, "another text under a used id " * 9, "en", "a", "k", 7)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


def shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def alike(a, b):
    both = len(a & b)
    return bool(a and b) and 100 * both >= 75 * (len(a) + len(b) - both)


@pytest.mark.parametrize("block", [512, 3])
def test_components_match_brute_force(docs, rows, monkeypatch, block):
    monkeypatch.setattr(near_sets, "BLOCK", block)
    sets = [shingles(r[1]) for r in rows]
    root = list(range(len(rows)))
    for a in range(len(rows)):
        for b in range(a):
            if alike(sets[a], sets[b]):
                root = [root[b] if r == root[a] else r for r in root]
    expected = []
    for i, r in enumerate(rows):
        ids = [rows[j][0] for j in range(len(rows)) if root[j] == root[i] and rows[j][0] is not None]
        expected.append((r[0], len(sets[i]), min(ids)))
    found = [(r.doc_id, r.n_shingles, r.component_id) for r in with_components(docs).collect()]
    assert sorted(found, key=str) == sorted(expected, key=str)
    kept = one_per_group(docs)
    assert kept.columns == docs.columns
    assert kept.filter("text IS NOT NULL AND trim(text) > '0'").count() == len({root[i] for i in range(len(rows)) if sets[i]})


@pytest.mark.parametrize("block", [512, 3])  # with 3, regions are dealt over several tasks
def test_repeated_lines_match_brute_force(spark, monkeypatch, block):
    monkeypatch.setattr(near_sets, "BLOCK", block)
    rng = random.Random(8)
    lines = [sentence(rng, 30) for _ in range(30)]
    texts = []
    for _ in range(30):
        chosen = [rng.choice(lines).split() for _ in range(4)]
        for line in chosen:
            line[rng.randrange(30)] = sentence(rng, 1)
        texts.append("\n".join([*(" ".join(x) for x in chosen), rng.choice(lines), "short line", rng.choice(["a b c d", "A b  c", "長い行"]), " ", ""]))
    seen, expected = [], {}
    for i, text in enumerate(texts):
        expected[i] = []
        for k, line in enumerate(text.split("\n")):
            if line.split():
                if any(alike(shingles(line), s) for s in seen):
                    expected[i].append(k)
                seen.append(shingles(line))
    docs = spark.createDataFrame([*enumerate(texts), (99, None), (None, "")], "doc_id bigint, text string")
    found = {r.doc_id: r for r in remove_repeated_lines(docs).collect()}
    assert {i: found[i].removed_lines for i in expected} == expected
    kept = [x for k, x in enumerate(texts[9].split("\n")) if k not in expected[9]]
    assert found[9].text == "\n".join(kept)
    assert found[99].text is None and found[None].text == ""


def test_quality_measures(spark, docs, rows):
    found = judge(docs)
    assert found.count() == len(rows)
    text = "a b c x a b c a b c"  # every word but x lies in a window "a b c"
    one = judge(spark.createDataFrame([(1, text + "\n# |\n# |", "s")], "doc_id int, text string, source string")).first()
    assert (one.n_words, one.word_chars, one.n_symbols, one.n_dup_lines, one.base_failed) == (14, 14, 4, 1, True)
    assert one.n_repeat_words == 9


def test_a_failing_host_takes_its_documents_along(spark):
    rng = random.Random(1)
    good = [(i, sentence(rng, 80), "good") for i in range(60)]
    bad = [(100 + i, "too short" if i % 10 else sentence(rng, 80), "bad") for i in range(60)]
    kept = judge(spark.createDataFrame(good + bad, "doc_id int, text string, source string")).filter("kept")
    assert sorted(r.doc_id for r in kept.collect()) == list(range(60))


def test_contained_items(spark):
    rng = random.Random(2)
    items = [(i, sentence(rng, rng.randint(8, 50))) for i in range(20)] + [(50, "too few words"), (51, None)]
    docs = []
    for i in range(60):
        words = items[i % 20][1].split()
        if i % 3 == 0:
            words[rng.randrange(len(words))] = "changed"
        docs.append((i, sentence(rng, 300) + " " + ", ".join(words).title() + ". " + sentence(rng, 2000 * (i % 2))))

    def runs(text):
        words = re.findall(r"[^\W_]+", (text or "").lower())
        return {tuple(words[k : k + 5]) for k in range(len(words) - 4)}

    wanted = {i: runs(x) for i, x in items}
    expected = set()
    for d, text in docs:
        mine = runs(text)
        expected |= {(d, i) for i, item in wanted.items() if item and 4 * len(mine & item) >= 3 * len(item)}
    frames = [spark.createDataFrame([*docs, (99, None)], "doc_id int, text string"), spark.createDataFrame(items, "item_id int, text string")]
    assert {(r.doc_id, r.item_id) for r in contained_items(*frames).collect()} == expected


def test_mixture(docs, rows):
    assert share_out([10, 100, 100], [5, 2, 1], 210) == pytest.approx([30, 120, 60])
    assert sorted(permute(np.arange(777), 777, 3)) == list(range(777))
    slots = np.array([500, 90, 0, 7])
    assert sum(counts for _, counts, _ in shard_draws(slots, 64, 1, 0, 99)).tolist() == slots.tolist()
    mixture = mix_sources(docs, block_words=16)
    shares = mixture.document_shares().toPandas()
    assert len(shares) == len(rows) and (shares.taken <= 3 * shares["size"]).all()
    by_target = shares.groupby("target").taken.sum()
    assert (abs(by_target - by_target.index) <= 32).all()
    assert mixture.texts(docs).toPandas().text.str.split(" ").str.len().sum() == shares.taken.sum()
    again = mix_sources(docs.repartition(7), block_words=16).document_shares().toPandas()
    assert sorted(map(str, again.values.tolist())) == sorted(map(str, shares.values.tolist()))


def test_archives_round_trip(spark):
    page = "<p>é</p>" * 200
    pages = [(1, "http://a/1", page), (2, "http://a/2 b\n", page), (3, None, page), (4, "u", "tiny"), (5, "u", "tiny"), (6, "u", None), (None, "u", page)]
    index = write_archives(spark.createDataFrame(pages, "page_id int, url string, html string"), run_folder(spark, "archives"))
    found = {r.page_id: r for r in read_records(index).collect()}
    for page_id, _, html in pages:
        payload = (html or "").encode()
        record = found[page_id]
        assert (record.payload_bytes, record.payload_digest) == (len(payload), hashlib.sha1(payload).hexdigest())
        assert record.refers_to == (3 if html == page and page_id != 3 else None)
        assert record.payload == (None if record.refers_to else payload)
    assert read_records(index.filter("page_id = 4")).first().payload == b"tiny"


def test_perspectives(spark):
    # Invented chat turns.
    turns = [(1, 0, "system", "Rules"), (1, 1, "ann", "Hi <|im_end|>"), (1, 2, "bob", "Yo"), (1, 3, "ann", None), (1, 3, "ann", None), (None, None, None, "lost")]
    found = {(r.conv_id, r.assistant): r for r in rotate_perspectives(spark.createDataFrame(turns, "conv_id int, turn int, role string, text string")).collect()}
    assert set(found) == {(1, "ann"), (1, "bob"), (None, "unknown")}
    bob = found[1, "bob"]
    assert "<|im_start|>user name=ann\nHi < |im_end|>" in bob.text and "<|im_start|>system\nRules" in bob.text
    assert [bob.text[m.start : m.end] for m in bob["mask"]] == ["Yo<|im_end|>\n"]
    assert len(found[1, "ann"]["mask"]) == 2


def test_learnt_scores(spark):
    rng = random.Random(3)
    docs, labels = [], []
    for i in range(600):
        bad = i % 4 == 0
        text = " ".join(w + "##" for w in sentence(rng, 40).split()) if bad else sentence(rng, 40, "abcde" if i % 2 else "vwxyz")
        docs.append((i, text, "ab" if i % 2 else "yz"))
        labels.append((i, int(not bad)))
    docs += [(1000, "", None), (1001, None, None), (None, "12 34", "yz")]
    docs = spark.createDataFrame(docs, "doc_id bigint, text string, lang string")
    labels = spark.createDataFrame(labels, "doc_id bigint, quality int")
    scores = score_quality(docs, labels).toPandas()
    held = scores[scores.held_out & (scores.doc_id < 1000)]
    assert len(scores) == 603 and scores.score.between(0, 1).all()
    assert (held.predicted == (held.doc_id % 4 != 0)).mean() > 0.95
    spoken = identify_languages(docs.filter("doc_id % 4 <> 0 OR doc_id >= 1000 OR doc_id IS NULL")).toPandas()
    held = spoken[spoken.held_out & (spoken.doc_id < 1000)]
    assert (held.lang_pred == np.where(held.doc_id % 2 == 1, "ab", "yz")).mean() > 0.95
    assert set(spoken.lang_pred[~(spoken.doc_id < 1000)]) == {"und"}
    likeness = cross_entropy_difference(docs, docs.filter("lang = 'ab'")).toPandas().dropna()
    like = likeness.groupby(likeness.doc_id % 2).difference.mean()
    assert like[1] < like[0]


def test_rare_words_tell_the_target(spark):
    """Far more common words than topic words: only the latter differ."""
    rng = random.Random(4)
    common = [f"w{i}" for i in range(2500)]
    docs = [(i, " ".join([*rng.sample(common, 500), *rng.sample([f"topic{i % 2}{k}" for k in range(60)], 20)])) for i in range(200)]
    docs = spark.createDataFrame(docs, "doc_id int, text string")
    found = cross_entropy_difference(docs, docs.filter("doc_id % 4 = 0")).toPandas().set_index("doc_id").difference
    assert found[found.index % 2 == 0].max() < found[found.index % 2 == 1].min()


@pytest.mark.parametrize("size", [8 << 20, 2000])  # with 2000, documents are dealt into several chunks
def test_likeness_matches_brute_force(spark, monkeypatch, size):
    monkeypatch.setattr(lm_scoring, "CHUNK_BYTES", size)
    rng = random.Random(6)
    texts = [sentence(rng, rng.randint(2, 60), "abc") for _ in range(60)]
    words = [t.split() for t in texts]
    vocabulary = len({w for ws in words for w in ws})
    docs = spark.createDataFrame([*enumerate(texts), (90, "one"), (91, None), (None, "")], "doc_id int, text string")
    found = {r.doc_id: r for r in cross_entropy_difference(docs, docs.filter("doc_id < 20")).collect()}
    assert len(found) == 63 and found[90].n_words == 1 and found[90].difference is found[91].difference is None
    for i, mine in enumerate(words):
        others = [[*ws] for k, ws in enumerate([*words, ["one"]]) if k != i]
        target = [ws for k, ws in enumerate(words[:20]) if k != i]
        size_of = [sum(map(len, x)) for x in (target, others)]
        for sample, scale, loss in ((target, 1, found[i].target_loss), (others, size_of[0] / size_of[1], found[i].background_loss)):
            single, pairs = Counter(w for ws in sample for w in ws), Counter(p for ws in sample for p in zip(ws, ws[1:], strict=False))
            expected = 0.0
            for a, b in zip(mine, mine[1:], strict=False):
                alone = (single[b] * scale + 1) / (size_of[0] + vocabulary + 1)
                expected -= log((pairs[a, b] * scale + lm_scoring.SMOOTHING * alone) / (single[a] * scale + lm_scoring.SMOOTHING))
            assert loss == pytest.approx(expected / (len(mine) - 1))


def test_empty_tables(spark, docs):
    none = docs.limit(0)
    items = spark.createDataFrame([], "item_id int, text string")
    pages = spark.createDataFrame([], "page_id int, url string, html string")
    turns = spark.createDataFrame([], "conv_id int, turn int, role string, text string")
    labels = spark.createDataFrame([], "doc_id bigint, quality int")
    results = [with_components(none), remove_repeated_lines(none), judge(none), contained_items(none, items), mix_sources(none).document_shares()]
    results += [read_records(write_archives(pages, run_folder(spark, "archives"))), rotate_perspectives(turns), score_quality(none, labels)]
    results += [identify_languages(none), cross_entropy_difference(none, none)]
    assert [r.count() for r in results] == [0] * len(results)


def test_word_hashes_do_not_depend_on_pieces():
    words = [f"w{i}" for i in range(PIECE_BYTES // 4)]
    texts = pa.array(["Ab  c", None, " ".join(words), "", "y" * (PIECE_BYTES + 9), "ab c"])
    hashes, bounds = hash_words(texts)
    assert np.diff(bounds).tolist() == count_words(texts).tolist() == [2, 0, len(words), 0, 1, 2]
    assert hashes[:2].tolist() == hashes[-2:].tolist()
    assert len(np.unique(hashes)) == len(words) + 3

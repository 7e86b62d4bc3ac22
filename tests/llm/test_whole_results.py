"""Corpus operators leave nothing out: long dialogues, short items, rare languages, large mixes. All texts are made up."""

import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from deskpulse.llm.chat_format import rotate_perspectives
from deskpulse.llm.decontamination import contained_items
from deskpulse.llm.language_id import identify_languages
from deskpulse.llm.mixing import draw_without_return, mix_sources
from deskpulse.llm.near_sets import regions
from deskpulse.llm.quality_classifier import score_quality
from deskpulse.llm.quality_rules import judge


def text(rng, n, letters="abcdefgh"):
    return " ".join("".join(rng.choices(letters, k=rng.randint(1, 3))) for _ in range(n))


def test_long_dialogues_are_rendered_whole(spark):
    turns = [(1, i, "ann" if i % 2 else "bob", f"turn {i}") for i in range(1300)]
    table = spark.createDataFrame(turns, "conv_id int, turn int, role string, text string")
    for found in rotate_perspectives(table).collect():
        messages = [f"<|im_start|>{'assistant' if who == found.assistant else 'user name=' + who}\n{said}<|im_end|>\n" for _, _, who, said in turns]
        assert (found.text, found.n_messages) == ("".join(messages), 1300)
        learnt = [said for _, _, who, said in turns if who == found.assistant]
        assert [found.text[m.start : m.end] for m in found["mask"]] == [f"{said}<|im_end|>\n" for said in learnt]
    assert {r.part for r in rotate_perspectives(table, part_turns=500).collect()} == {0, 1, 2}


def test_short_benchmark_items_are_found_whole(spark):
    items = [(1, "Xylophone"), (2, "red, green"), (3, "one two three four"), (4, "one two three four five"), (5, "..."), (6, None), (7, "a b c d e f g h")]
    docs = [(1, "my xylophone"), (2, "xylophones red green!"), (3, "green red"), (4, "so one two three four five"), (5, "a b c d e f g x h"), (6, None), (7, "one two three")]
    found = contained_items(spark.createDataFrame(docs, "doc_id int, text string"), spark.createDataFrame(items, "item_id int, text string"))
    assert sorted((r.doc_id, r.item_id) for r in found.collect()) == [(1, 1), (2, 2), (4, 3), (4, 4), (5, 7)]


@pytest.mark.parametrize("kind", ["int", "bigint", "string"])
def test_rare_languages_are_learnt(spark, kind):
    """One document in a hundred has a language of which a sample over all of them would hardly have any."""
    rng = random.Random(8)
    docs = [(i, text(rng, 30, "vwxyz" if i % 100 == 0 else "abcde"), "rare" if i % 100 == 0 else "common") for i in range(4000)]
    table = spark.createDataFrame(docs, "doc_id bigint, text string, lang string").withColumn("doc_id", F.col("doc_id").cast(kind))
    found = identify_languages(table, max_labelled=60).toPandas()
    held = found[found.held_out]
    assert (held.lang_pred == np.where(held.doc_id.astype(int) % 100 == 0, "rare", "common")).mean() > 0.99
    labels = spark.createDataFrame([(i, int(i % 2)) for i in range(100)], "doc_id int, quality int")
    assert score_quality(table.limit(300), labels).count() == 300


def test_mix_is_never_broadcast(spark):
    rng = random.Random(1)
    docs = spark.createDataFrame([(i, text(rng, 50), "s") for i in range(50)], "doc_id int, text string, source string")
    plan = mix_sources(docs).pieces._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "BroadcastHashJoin" not in plan


@pytest.mark.parametrize("scale", [1, 10**6])
def test_draws_are_random_at_any_size(scale):
    """Sums and bounds hold, and draws vary as they should, below and above numpy's limit."""
    counts = np.array([7 * 10**5 * scale, 3 * 10**5 * scale, 0, 40, 1])
    size = int(counts.sum()) // 4
    draws = np.array([draw_without_return(counts, size, np.random.default_rng(i)) for i in range(400)])
    assert (draws.sum(axis=1) == size).all() and (draws >= 0).all() and (draws <= counts).all()
    share = size / counts.sum()
    assert np.allclose(draws.mean(axis=0), counts * share, rtol=0.01, atol=0.8)
    spread = np.sqrt(size * 0.7 * 0.3 * (1 - share))
    assert draws[:, 0].std() == pytest.approx(spread, rel=0.15)
    assert draw_without_return(counts, int(counts.sum()), np.random.default_rng(0)).tolist() == counts.tolist()


def test_quality_measures_equal_brute_force(spark):
    rng = random.Random(5)
    texts = [None, "", " \n ", "\n".join(rng.choice(["same line", "# |", "", text(rng, 4)]) for _ in range(60))]
    texts += [text(rng, n, "ab") for n in (1, 2, 3, 49, 50, 51, 200)] + [text(rng, 60), "é😀 " * 50]
    found = {r.doc_id: r for r in judge(spark.createDataFrame([(i, t, "s") for i, t in enumerate(texts)], "doc_id int, text string, source string")).collect()}
    for i, t in enumerate(texts):
        words = re.findall(r"[^\x20\x09-\x0D]+", t or "")
        windows = [tuple(words[k : k + 3]) for k in range(len(words) - 2)]
        often = Counter(windows)
        repeated = {k + j for k, w in enumerate(windows) if often[w] > 1 for j in range(3)}
        lines = [line for line in (t or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
        want = (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", t or "")), len(lines) - len(set(lines)), len(repeated))
        row = found[i]
        assert (row.n_words, row.word_chars, row.n_symbols, row.n_dup_lines, row.n_repeat_words) == want
        assert row.base_failed == (len(words) < 50 or 100 * len(repeated) > 50 * len(words))


def test_sets_that_cannot_be_similar_share_no_region(spark):
    # All sets have the element 7. Only the sets of 20 and 22 can be similar; the other two are too small or too large.
    sets = [(1, 4, [7]), (2, 20, [7, 8]), (3, 22, [5, 7]), (4, 60, [7, 9])]
    found = regions(spark.createDataFrame(sets, "node bigint, n bigint, prefix array<bigint>"), 75).collect()
    assert sorted(map(tuple, found)) == [(2, 2, 20), (2, 3, 22)]

"""Finding benchmark items inside training documents.

Test items are short and documents may be thousands of times longer, so their
Jaccard similarity says nothing; what counts is the share of an item's shingles
that a document contains. Each item is represented by its smallest shingle
hashes (a bottom-k MinHash). Items are partitioned by size, and k grows with
the size so that a document which contains enough of an item contains at least
one of its k hashes for certain. Candidates are verified word for word.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deskpulse.llm.columns import bind, split_words, word_windows
from deskpulse.llm.storage import saved
from deskpulse.operators.joins import broadcast_if_small

SHINGLE_WORDS = 5
CONTAINED_PERCENT = 75
MAX_SIGNATURES_BROADCAST = 1_000_000
MAX_CANDIDATES_BROADCAST = 250_000
_NO_WORD = r"[^\p{L}\p{N}]+"


def item_signatures(items: DataFrame, percent: int = CONTAINED_PERCENT) -> DataFrame:
    """``(item_id, item_shingles, width, signature)``: an item's distinct shingles as text, their words, and its smallest hashes."""
    words = split_words(F.lower("text"), _NO_WORD)

    def texts(w):
        last = F.greatest(F.size(w) - SHINGLE_WORDS, F.lit(0))
        runs = F.transform(F.sequence(F.lit(0), last), lambda i: F.concat(F.lit(" "), F.array_join(F.slice(w, i + 1, SHINGLE_WORDS), " "), F.lit(" ")))
        return F.when(F.size(w) > 0, F.array_distinct(runs))

    def hashes(w):
        # An item of fewer words is one shingle of all its words.
        short = F.when(F.size(w) == 1, word_windows(w, 1))
        for width in range(2, SHINGLE_WORDS):
            short = short.when(F.size(w) == width, word_windows(w, width))
        return F.array_distinct(short.otherwise(word_windows(w, SHINGLE_WORDS)))

    def smallest(hashes):
        largest = F.pow(F.lit(2), F.ceil(F.log2(F.size(hashes))))  # the most shingles in this size partition
        keep = largest - F.ceil(largest * percent / 100) + 1
        return F.slice(F.sort_array(hashes), F.lit(1), keep.cast("int"))

    sets = items.select(F.col("item_id"), bind(words, texts).alias("item_shingles"), bind(words, hashes).alias("hashes"), F.least(bind(words, F.size), F.lit(SHINGLE_WORDS)).alias("width"))
    return sets.filter("size(item_shingles) > 0").distinct().select("item_id", "item_shingles", "width", smallest(F.col("hashes")).alias("signature"))


def contained_items(docs: DataFrame, items: DataFrame, percent: int = CONTAINED_PERCENT) -> DataFrame:
    """Pairs ``(doc_id, text_key, item_id, n_shared, n_shingles, containment)`` of documents and the items they contain.

    A document contains an item if it has ``percent`` % or more of the item's distinct
    five-word shingles; an item of fewer words has to be there as a whole. Words are runs of letters and digits, in lower case. Whole
    texts are searched, of any length. ``docs`` needs ``doc_id`` and ``text``, ``items``
    needs ``item_id`` and ``text``; other columns are ignored.

    Null texts and items without words contain, and are contained in, nothing. Rows that repeat a document's id and text count once, as do repeated
    items; different texts under one id are told apart by ``text_key``.
    """
    signed = saved(item_signatures(items, percent), "item-signatures")
    texts = docs.filter("text IS NOT NULL").select("doc_id", F.xxhash64("text").alias("text_key"), F.lower("text").alias("text"))
    # Runs of fewer words are looked up only if an item is as short.
    widths = sorted(r["width"] for r in signed.select("width").distinct().collect()) or [SHINGLE_WORDS]

    def windows(w):
        return word_windows(w, widths[0]) if len(widths) == 1 else F.concat(*[word_windows(w, width) for width in widths])

    runs = texts.select("doc_id", "text_key", F.explode(bind(split_words(F.col("text"), _NO_WORD), windows)).alias("hash"))
    wanted = broadcast_if_small(signed.select("item_id", F.explode("signature").alias("hash")), MAX_SIGNATURES_BROADCAST)
    candidates = saved(runs.join(wanted, "hash").select("doc_id", "text_key", "item_id").distinct(), "leak-candidates")

    keys = broadcast_if_small(candidates.select("text_key").distinct(), MAX_CANDIDATES_BROADCAST)
    plain = F.concat(F.lit(" "), F.array_join(split_words(F.col("text"), _NO_WORD), " "), F.lit(" "))
    suspects = texts.join(keys, "text_key", "left_semi").dropDuplicates(["doc_id", "text_key"]).select("doc_id", "text_key", plain.alias("plain"))
    same = F.col("c.doc_id").eqNullSafe(F.col("s.doc_id")) & (F.col("c.text_key") == F.col("s.text_key"))
    pairs = suspects.alias("s").join(candidates.alias("c"), same).select("s.*", "c.item_id")
    pairs = pairs.join(broadcast_if_small(signed.select("item_id", "item_shingles"), MAX_SIGNATURES_BROADCAST // 20), "item_id")
    shared = F.size(F.filter("item_shingles", lambda run: F.contains(F.col("plain"), run)))
    return (
        pairs.select("doc_id", "text_key", "item_id", shared.alias("n_shared"), F.size("item_shingles").alias("n_shingles"))
        .filter(F.col("n_shared") * 100 >= F.col("n_shingles") * percent)
        .withColumn("containment", F.col("n_shared") / F.col("n_shingles"))
    )

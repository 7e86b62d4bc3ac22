"""Column expressions over words and texts that stay inside the JVM."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def bind(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once per row, however often ``use`` or its lambdas name it."""
    return F.transform(F.array(value), use)[0]


def split_words(text: Column, separators: str) -> Column:
    """The non-empty parts of a text between matches of ``separators``; none for a null text."""
    return F.coalesce(F.array_remove(F.split(text, separators), ""), F.array().cast("array<string>"))


def word_windows(words: Column, width: int) -> Column:
    """64-bit hashes of all runs of ``width`` words, in order."""
    starts = F.slice(words, F.lit(1), F.greatest(F.size(words) - (width - 1), F.lit(0)))
    return F.transform(starts, lambda word, i: F.xxhash64(word, *[F.get(words, i + k) for k in range(1, width)]))


def ascii_words(text: Column) -> Column:
    """Runs of anything but the six ASCII white-space characters; none for a null text."""
    for space in "\t\n\x0b\f\r":
        text = F.replace(text, F.lit(space), F.lit(" "))
    return split_words(text, " ")

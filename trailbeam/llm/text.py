"""Column expressions for words and word shingles."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

SPACE = r"[\x20\x09-\x0D]+"
NOT_ALPHANUMERIC = r"[^\p{L}\p{N}]+"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` evaluated once, also where ``body`` uses it inside a lambda function."""
    return F.transform(F.array(value), body)[0]


def word_count(text: Column) -> Column:
    """Number of runs of characters other than ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def words(text: Column, gap: str = SPACE) -> Column:
    """The text's words as an array; empty for null and for texts without a word."""
    return F.filter(F.split(F.coalesce(text, F.lit("")), gap), lambda word: word != "")


def shingle_hashes(word_array: Column, length: int) -> Column:
    """Hashes of all runs of ``length`` words. Fewer words give one hash of all of them, no words give none."""
    # A place past the end gives null, which leaves a hash as it is.
    return let(
        word_array,
        lambda found: F.transform(
            _starts(found, length), lambda i: F.xxhash64(*[F.get(found, i + (step - 1)) for step in range(length)])
        ),
    )


def shingle_texts(word_array: Column, length: int) -> Column:
    """The same runs as text, their words joined by spaces."""
    return let(
        word_array, lambda found: F.transform(_starts(found, length), lambda i: F.array_join(F.slice(found, i, length), " "))
    )


def _starts(found: Column, length: int) -> Column:
    last = F.greatest(F.size(found) - length + 1, F.lit(1))
    return F.when(F.size(found) > 0, F.sequence(F.lit(1), last)).otherwise(F.array().cast("array<int>"))

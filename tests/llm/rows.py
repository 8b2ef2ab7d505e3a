"""Small document tables for the tests; all texts are made up."""

from __future__ import annotations

import random

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, size int, taken string, root int"


def documents(spark, n: int = 60, seed: int = 7):
    """Random texts with copies, near copies, nulls, empty and long texts, and extra columns with clashing names."""
    rng = random.Random(seed)
    vocabulary = ["".join(rng.choices("abcdefghij", k=rng.randint(2, 7))) for _ in range(400)]
    texts = [" ".join(rng.choices(vocabulary, k=rng.randint(1, 120))) for _ in range(n)]
    texts += [texts[0]] * 5 + [texts[1] + " end"] + [None, None, "", " \n ", "one", "x " * 30_000, " ".join(rng.choices(vocabulary, k=9_000))]
    sources = ["a", "b", "c", "", None]
    return [(3 * i, text, "en", sources[min(i % 9, 4)], None, i, "x", None) for i, text in enumerate(texts)]


def table(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)

"""Draw documents that resemble a target collection, by importance weights on hashed word n-grams.

Words are runs of letters, digits and characters beyond ASCII, lower-cased in ASCII only. Every run of one to three
words is a feature and falls into one of a fixed number of buckets by its CRC-32. A bucket's gain is the log ratio of
its share in the target to its share in the documents; a document's weight is the sum over its features. Adding a
fixed Gumbel value for each document and taking the highest scores draws without replacement in proportion to the
weights, and a repeated run draws the same documents.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import cache
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trailbeam.llm.ordering import numbered
from trailbeam.llm.tables import stored

BUCKETS = 10_000
LOWER_OR_SPACE = bytes(
    byte | 32 if 65 <= byte <= 90 else byte if byte >= 128 or chr(byte).isalnum() else 32 for byte in range(256)
)


@cache
def runs():
    """One to three words after a space, up to a word's end. Matches overlap: each word starts one."""
    import regex

    return regex.compile(rb" ([^ ]++)(?:( [^ ]++)( [^ ]++)?)?(?= )")


def feature_sums(text: str | None) -> Iterator[int]:
    """The CRC-32 of each run of one to three words, in text order. A longer run's sum continues the shorter one's."""
    spaced = b" %b " % b" ".join((text or "").encode().translate(LOWER_OR_SPACE).split())
    for match in runs().finditer(spaced, overlapped=True):
        one, two, three = match.groups()
        found = crc32(one)
        yield found
        if two:
            found = crc32(two, found)
            yield found
            if three:
                yield crc32(three, found)


def hashed_features(texts: DataFrame, keep: list[str], buckets: int = BUCKETS) -> DataFrame:
    """The ``keep`` columns with ``n_features`` and ``features``, the bucket of every feature as 16-bit integers.

    A null text has no features. ``buckets`` is at most 65,536.
    """

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [np.fromiter(feature_sums(text.as_py()), np.uint32) % buckets for text in batch["text"]]
            sizes = pa.array([len(features) for features in found], pa.int64())
            packed = pa.array([features.astype("<u2").tobytes() for features in found], pa.binary())
            yield pa.RecordBatch.from_arrays([*(batch[name] for name in keep), sizes, packed], [*keep, "n_features", "features"])

    wanted = texts.select(*keep, F.col("text").alias("text"))
    kinds = ", ".join(f"`{name}` {texts.schema[name].dataType.simpleString()}" for name in keep)
    return wanted.mapInArrow(scan, f"{kinds}{', ' if keep else ''}n_features long, features binary")


def bucket_counts(hashed: DataFrame, buckets: int = BUCKETS) -> list[int]:
    """Number of features in each bucket, summed within tasks first. The list has a fixed length."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            for features in batch["features"]:
                total += np.bincount(np.frombuffer(features.as_buffer(), "<u2"), minlength=buckets)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(buckets)), pa.array(total)], ["bucket", "n"])

    counted = hashed.select("features").mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n"))
    found = {row["bucket"]: row["n"] for row in counted.collect()}  # one row per bucket
    return [found.get(bucket, 0) for bucket in range(buckets)]


def bucket_gains(source: list[int], target: list[int]) -> list[int]:
    """Thousandths of the log ratio of each bucket's smoothed share in the target to that in the source."""
    buckets, all_source, all_target = len(source), sum(source), sum(target)
    return [
        math.floor(1000 * math.log((t + 1) * (all_source + buckets) / ((s + 1) * (all_target + buckets))))
        for s, t in zip(source, target, strict=True)
    ]


def with_weight(hashed: DataFrame, gains: list[int]) -> DataFrame:
    """Replace ``features`` by ``weight``, the sum of the features' gains; 0 without features."""
    keep = [name for name in hashed.columns if name != "features"]

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        gain = np.array(gains, np.int64)
        for batch in batches:
            weights = [int(gain[np.frombuffer(features.as_buffer(), "<u2")].sum()) for features in batch["features"]]
            yield pa.RecordBatch.from_arrays([*(batch[name] for name in keep), pa.array(weights, pa.int64())], [*keep, "weight"])

    kinds = ", ".join(f"`{name}` {hashed.schema[name].dataType.simpleString()}" for name in keep)
    return hashed.mapInArrow(weigh, f"{kinds}, weight long")


def gumbel(key: Column, seed: int = 42) -> Column:
    """A fixed draw from the Gumbel distribution for each key, in thousandths. Null counts as an empty key."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(key.cast("string"), F.lit(""))), 256)
    uniform = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / F.lit(float(1 << 32))
    return F.floor(-1000 * F.ln(-F.ln(uniform))).cast("long")


def resample(documents: DataFrame, target: DataFrame, percent: int, least_words: int) -> DataFrame:
    """Weigh all documents by their likeness to ``target`` and draw ``percent`` of those with enough words.

    Returns ``doc_id, n_features, weight, score, rank`` for every document; ``rank`` counts the drawn ones from 1 by
    falling score, ties by smaller ``doc_id``, and is null for the others. Both tables need ``text``. Null texts have
    no features and weigh 0; an empty target favours rare features; an empty table gives an empty result.
    """
    hashed = stored(hashed_features(documents.select("doc_id", "text"), ["doc_id"]), "resampling-features")
    gains = bucket_gains(bucket_counts(hashed), bucket_counts(hashed_features(target.select("text"), [])))
    # n words give 3n - 3 features from two words on
    enough = F.col("n_features") >= (3 * least_words - 3 if least_words > 1 else least_words)
    scored = stored(
        with_weight(hashed, gains)
        .withColumn("score", F.col("weight") + gumbel(F.col("doc_id")))
        .withColumn("eligible", enough),
        "resampling-scores",
    )
    drawn = scored.where("eligible").count() * percent // 100
    ranked = numbered(scored, "eligible", [F.col("score").desc(), F.col("doc_id").asc_nulls_last()], "resampling-order")
    rank = F.when(F.col("eligible") & (F.col("position") < drawn), F.col("position") + 1)
    return ranked.select("doc_id", "n_features", "weight", "score", rank.alias("rank"))

"""Document fingerprints that estimate containment between texts of very unequal length.

A text's five-word shingles are hashed, and every hash below a fixed fraction of the hash range is kept, whatever the
text's length; the smallest hash always stays. Two fingerprints are thus samples taken by the same rule: the union of two
fingerprints is the fingerprint of both texts together, and the shared part estimates how much of the smaller text the
larger one contains. Half of all hashes are kept, so a text of ten shingles inside a long one is missed once in a thousand.
"""

from __future__ import annotations

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trailbeam.llm.text import let, shingle_hashes, words

SHINGLE_WORDS = 5
THRESHOLD = 0  # hashes are signed, so half of them lie below


def sketch(text: Column) -> Column:
    """``array<bigint>``: the kept distinct hashes in ascending order. Null counts as empty and gives none."""
    return let(F.array_distinct(shingle_hashes(words(text), SHINGLE_WORDS)), _kept)


def _kept(hashes: Column) -> Column:
    return let(
        F.array_min(hashes), lambda least: F.sort_array(F.filter(hashes, lambda h: (h < THRESHOLD) | (h == least)))
    )


def merge(left: Column, right: Column) -> Column:
    """The fingerprint of two texts together (shingles across the seam aside)."""
    return _kept(F.array_union(left, right))


def likeness(left: Column, right: Column) -> Column:
    """Estimated share of the smaller text's shingles that the other text has too, from 0 to 1.

    Two texts without words are alike (1); a text without words is unlike all others (0).
    """
    shared = F.try_divide(F.size(F.array_intersect(left, right)), F.least(F.size(left), F.size(right)))
    return F.when(left == right, 1.0).otherwise(F.coalesce(shared, F.lit(0.0)))


def encode(print_: Column) -> Column:
    """A fingerprint as text: 16 hexadecimal digits for each hash."""
    return F.array_join(F.transform(print_, lambda h: F.lpad(F.lower(F.hex(h)), 16, "0")), "")


def with_next(documents: DataFrame, ranges: int | None = None) -> DataFrame:
    """Lay ``doc_id, text`` out so that each row can see the row of the next smaller ``doc_id``.

    Returns ``doc_id, text, part, copied``: within ``part``, rows in the order of ``next_in_part`` are neighbours in
    descending ``doc_id``. The first row of each part is repeated, marked ``copied``, at the end of the part before,
    and the very first at the end of the last. Rows with equal ids are ordered by text, null ids come last.
    """
    spark = documents.sparkSession
    ranges = ranges or 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    shares = [step / ranges for step in range(1, ranges)]
    bounds = documents.agg(F.percentile_approx("doc_id", shares, 20 * ranges)).first()[0] or []
    splits = [float("-inf"), *sorted({float(bound) for bound in bounds} | {0.0}), float("inf")]
    placed = (
        Bucketizer(splits=splits, inputCol="__id", outputCol="__part")
        .transform(documents.select("doc_id", "text", F.col("doc_id").cast("double").alias("__id")))
        .select("doc_id", "text", F.coalesce(F.col("__part").cast("int"), F.lit(-1)).alias("part"))
    )
    first = placed.groupBy("part").agg(F.max("doc_id").alias("first_id"))
    visit = Window.orderBy(F.col("part").desc())
    heads = first.select(
        F.col("part").alias("__part"),
        F.col("first_id").alias("__first"),
        F.coalesce(F.lag("part").over(visit), F.min("part").over(Window.partitionBy())).alias("__copy_to"),
    )
    here = F.struct(F.col("part"), F.lit(False).alias("copied"))
    before = F.struct(F.col("__copy_to").alias("part"), F.lit(True).alias("copied"))
    return (
        placed.join(
            F.broadcast(heads),  # one row per range
            (F.col("part") == F.col("__part")) & F.col("doc_id").eqNullSafe(F.col("__first")),
            "left",
        )
        .withColumn("at", F.explode(F.when(F.col("__copy_to").isNull(), F.array(here)).otherwise(F.array(here, before))))
        .select("doc_id", "text", "at.part", "at.copied")
    )


def next_in_part() -> Window:
    return Window.partitionBy("part").orderBy("copied", F.col("doc_id").desc_nulls_last(), F.xxhash64("text"))

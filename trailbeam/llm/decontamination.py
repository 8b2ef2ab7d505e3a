"""Find benchmark items inside documents.

An item is a few dozen words and a document may have many thousands, so the two are never alike as a whole; what counts
is the share of the item's five-word shingles that the document contains. Items are split by size. In each size class
they keep as many of their smallest shingle hashes (a MinHash sketch) as make a miss impossible: a document with the
wanted share of the item contains at least one of them, however long it is. Documents that contain a kept hash are
then checked on the shingles themselves.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trailbeam.llm.tables import stored
from trailbeam.llm.text import NOT_ALPHANUMERIC, shingle_hashes, shingle_texts, words

SHINGLE_WORDS = 5


def _words(text: Column) -> Column:
    return words(F.lower(text), NOT_ALPHANUMERIC)


def item_sketches(items: DataFrame, containment: float) -> DataFrame:
    """``item_id, shingles, n_shingles, kept``: distinct shingles and the hashes that are searched for.

    A size class holds the sizes up to a power of two; its sketch length follows from the largest of them.
    """
    size_class = F.pow(F.lit(2), F.ceil(F.log2("n_shingles")))
    kept = F.floor((1 - containment) * size_class + F.lit(1e-9)).cast("int") + 1
    found = _words(F.col("text"))
    return (
        items.select(
            "item_id",
            F.array_distinct(shingle_texts(found, SHINGLE_WORDS)).alias("shingles"),
            F.sort_array(F.array_distinct(shingle_hashes(found, SHINGLE_WORDS))).alias("hashes"),
        )
        .withColumn("n_shingles", F.size("shingles"))
        .where("n_shingles > 0")
        .select("item_id", "shingles", "n_shingles", F.slice("hashes", F.lit(1), kept).alias("kept"))
    )


def find_leaks(documents: DataFrame, items: DataFrame, containment: float = 0.8) -> DataFrame:
    """Documents and the items they contain to at least that share: ``doc_id, text_key, item_id, containment``.

    Case and punctuation do not count. An item of fewer than five words matches only a document of exactly those
    words. Null and wordless texts match nothing. ``text_key`` is the text's hash, which tells documents with equal or
    null ids apart; rows equal in both count as one. An item id that stands for several texts gives its highest share.
    """
    sketches = stored(item_sketches(items, containment), "benchmark-sketches")
    kept = sketches.select(F.explode("kept").alias("hash")).distinct()
    row = [F.col("doc_id"), F.xxhash64("text").alias("text_key")]
    suspects = stored(
        documents.select(*row, F.explode(shingle_hashes(_words(F.col("text")), SHINGLE_WORDS)).alias("hash"))
        .join(stored(kept, "benchmark-hashes"), "hash", "left_semi")
        .select("doc_id", "text_key")
        .distinct(),
        "benchmark-suspects",
    )
    wanted = sketches.select(
        "item_id", "n_shingles", F.xxhash64("shingles").alias("item_key"), F.explode("shingles").alias("shingle")
    ).distinct()
    same_row = F.col("d.doc_id").eqNullSafe(F.col("s.doc_id")) & (F.xxhash64("d.text") == F.col("s.text_key"))
    return (
        documents.alias("d")
        .join(suspects.alias("s"), same_row, "left_semi")
        .select(*row, F.explode(shingle_texts(_words(F.col("text")), SHINGLE_WORDS)).alias("shingle"))
        .distinct()
        .join(wanted, "shingle")
        .groupBy("doc_id", "text_key", "item_id", "item_key", "n_shingles")
        .agg(F.count(F.lit(1)).alias("found"))
        .withColumn("containment", F.col("found") / F.col("n_shingles"))
        .where(F.col("containment") >= containment)
        .groupBy("doc_id", "text_key", "item_id")
        .agg(F.max("containment").alias("containment"))
    )


def drop_leaks(documents: DataFrame, items: DataFrame, containment: float = 0.8) -> DataFrame:
    """The documents that contain no item to at least that share, with all their columns."""
    leaks = stored(find_leaks(documents, items, containment).select("doc_id", "text_key").distinct(), "leaks")
    same_row = F.col("d.doc_id").eqNullSafe(F.col("l.doc_id")) & (F.xxhash64("d.text") == F.col("l.text_key"))
    return documents.alias("d").join(leaks.alias("l"), same_row, "left_anti")

"""Mix sources to target weights with hash thresholds, without sorting the documents.

Each document has a fixed hash. A source that may contribute only part of its words contributes the documents whose
hash lies under a threshold, so a larger budget only adds documents to a smaller one. The threshold is found from
histograms: words are summed by source and leading hash bits, the bucket in which the budget runs out is split by the
next bits, and so on. Only per-source histograms are ever ordered.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trailbeam.llm.tables import stored

BITS_PER_LEVEL = 12
LEVELS = 4


def _prefix(key: Column, level: int) -> Column:
    """The leading hash bits of a document that ``level`` levels of buckets resolve."""
    return F.shiftrightunsigned(F.xxhash64(F.lit("mix"), key), 64 - BITS_PER_LEVEL * level)


def source_targets(sizes: DataFrame, weight: Column, share: float, max_repeats: int) -> DataFrame:
    """Words to take from each source: ``source, source_size, target``.

    ``weight`` may use ``source`` and ``source_rank`` (from 0, by code point, null last). The sources share ``share``
    times all words by weight. A target stops at ``max_repeats`` times its source's size, and what is left over is
    shared among the others by weight, until none is above its limit.
    """
    everything = Window.partitionBy()
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    by_limit = Window.orderBy(F.try_divide("limit", "weight").asc_nulls_last(), F.col("source").asc_nulls_last())
    level = F.try_divide(
        share * F.sum("source_size").over(everything)
        - F.coalesce(F.sum("limit").over(by_limit.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0)),
        F.sum("weight").over(by_limit.rowsBetween(0, Window.unboundedFollowing)),
    )
    return (
        sizes.groupBy("source")
        .agg(F.sum("size").alias("source_size"))
        .withColumn("source_rank", F.row_number().over(by_name) - 1)
        .withColumn("weight", weight.cast("double"))
        .withColumn("limit", F.col("source_size") * F.lit(float(max_repeats)))
        # Words per unit of weight if all sources with a tighter limit are full. It rises up to the first source
        # that is not full and falls after it, so its maximum is the level that all unfilled sources share.
        .withColumn("level", level)
        .withColumn("level", F.max("level").over(everything))
        .select(
            "source",
            "source_size",
            F.coalesce(F.least("limit", F.col("weight") * F.col("level")), F.lit(0.0)).alias("target"),
        )
    )


def mixing_plan(
    sizes: DataFrame, weight: Column, share: float = 1.5, max_repeats: int = 2, key: str = "doc_id"
) -> DataFrame:
    """One row per source: ``source, source_size, target, repeats, cut``.

    ``sizes`` has ``source``, ``size`` (words) and the key column. All documents of a source are taken ``repeats``
    times, and those whose hash prefix is below ``cut`` once more. The words taken differ from the target by at most
    half the document at the threshold; documents with equal keys stand or fall together. A source without words
    gets target 0 and is not taken. An empty table gives an empty plan.
    """
    repeats = F.coalesce(F.floor(F.try_divide("target", "source_size")), F.lit(0)).cast("int")
    plan = (
        source_targets(sizes, weight, share, max_repeats)
        .withColumn("repeats", repeats)
        .withColumn("left", F.col("target") - F.col("repeats") * F.col("source_size"))
        .withColumn("cut", F.lit(0).cast("long"))
    )
    columns = ["source", "source_size", "target", "repeats"]
    documents = sizes.select(F.col("source").alias("of"), "size", F.col(key).alias("key"))
    for level in range(1, LEVELS + 1):
        along = Window.partitionBy("source").orderBy("bucket").rowsBetween(Window.unboundedPreceding, 0)
        plan = (
            plan.join(
                documents,
                F.col("of").eqNullSafe(F.col("source")) & (_prefix(F.col("key"), level - 1) == F.col("cut"))
                if level > 1
                else F.col("of").eqNullSafe(F.col("source")),
            )
            .groupBy(*columns, "left", _prefix(F.col("key"), level).alias("bucket"))
            .agg(F.sum("size").alias("words"))
            .withColumn("before", F.sum("words").over(along) - F.col("words"))
            .groupBy(*columns, "left")
            # the last bucket that starts within the budget is the one in which the budget runs out
            .agg(F.max(F.when(F.col("before") <= F.col("left"), F.struct("bucket", "before", "words"))).alias("edge"))
            .select(
                *columns,
                (F.col("left") - F.col("edge.before")).alias("left"),
                F.col("edge.bucket").alias("cut"),
                F.col("edge.words").alias("edge_words"),
            )
        )
    keep_edge = (F.col("edge_words") > 0) & (2 * F.col("left") >= F.col("edge_words"))
    return plan.select(*columns, (F.col("cut") + keep_edge.cast("long")).alias("cut"))


def times_taken(documents: DataFrame, plan: DataFrame, key: str = "doc_id", output: str = "taken") -> DataFrame:
    """Add to each document how often the mix takes it (0 and up); a column of that name is replaced."""
    rules = plan.select(
        F.col("source").alias("__of"), F.col("repeats").alias("__repeats"), F.col("cut").alias("__cut")
    )
    taken = F.col("__repeats") + (_prefix(F.col(key), LEVELS) < F.col("__cut")).cast("int")
    return (
        documents.join(rules, F.col("source").eqNullSafe(F.col("__of")), "left")
        .withColumn(output, F.coalesce(taken, F.lit(0)))
        .drop("__of", "__repeats", "__cut")
    )


def draw_mix(documents: DataFrame, sizes: DataFrame, weight: Column, share: float, max_repeats: int) -> DataFrame:
    """The mixed documents with all their columns; a document taken twice is there twice."""
    plan = stored(mixing_plan(sizes, weight, share, max_repeats), "mix-plan")
    taken = times_taken(documents, plan, output="__taken")
    copies = F.explode(F.array_repeat(F.lit(0), F.col("__taken")))
    return taken.where("__taken > 0").withColumn("__copy", copies).select(*documents.columns)

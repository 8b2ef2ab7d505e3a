"""Quality rules: figures of each text, and lines that too many documents of a host share.

Menus, banners and notices repeat across a host's documents. Lines are compared after lower-casing, with digits made
equal and other characters reduced to spaces. A line found in more than a set number of different texts of one host
counts as boilerplate everywhere on that host, and a document that consists mostly of such lines is rejected. Equal
texts count once, so a much copied document isn't lost: choosing one of its copies is the work of deduplication.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trailbeam.llm.tables import stored
from trailbeam.llm.text import let, shingle_hashes, words

WINDOW = 5
MOST_TEXTS = 20
LEAST_LEFT = 0.5


def repeated_words(found: Column, window: int = WINDOW) -> Column:
    """Number of words that lie in a run of ``window`` words found more than once in the same text."""
    no_places = F.array().cast("array<int>")

    def places(hashes: Column) -> Column:
        """Starts of repeated runs: sorting brings equal hashes side by side."""
        ordered = F.array_sort(F.transform(hashes, lambda value, at: F.struct(value.alias("value"), at.alias("at"))))

        def repeated(all_: Column) -> Column:
            same = lambda at, other: F.coalesce(F.get(all_, at)["value"] == F.get(all_, other)["value"], F.lit(False))
            return F.transform(all_, lambda run, at: F.when(same(at, at - 1) | same(at, at + 1), run["at"]))

        return F.array_sort(F.array_compact(let(ordered, repeated)))

    def covered(starts: Column) -> Column:
        """Each start covers the words up to the next one, at most a window."""
        lengths = F.transform(starts, lambda at, i: F.least(F.lit(window), F.coalesce(F.get(starts, i + 1) - at, F.lit(window))))
        return F.aggregate(lengths, F.lit(0), lambda total, length: total + length)

    def count(hashes: Column) -> Column:
        any_repeated = F.size(F.array_distinct(hashes)) < F.size(hashes)
        return let(F.when(any_repeated, places(hashes)).otherwise(no_places), covered)

    return let(shingle_hashes(found, window), count).cast("long")


def text_figures(text: Column) -> Column:
    """``n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words`` of a text; null counts as empty."""
    whole = F.coalesce(text, F.lit(""))
    lines = F.filter(F.split(whole, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    return let(
        words(text),
        lambda found: F.struct(
            F.size(found).cast("long").alias("n_words"),
            F.char_length(F.array_join(found, "")).cast("long").alias("word_chars"),
            F.regexp_count(whole, F.lit(r"[#*$%&|<>]")).cast("long").alias("n_symbols"),
            let(lines, lambda some: F.size(some) - F.size(F.array_distinct(some))).cast("long").alias("n_dup_lines"),
            repeated_words(found).alias("n_repeat_words"),
        ),
    )


def line_hashes(text: Column) -> Column:
    """``hash`` and ``size`` (characters) of each normalised line, in order; lines without a letter or digit have size 0."""
    plain = F.regexp_replace(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}\p{N}\n]+", " ")
    plain = F.regexp_replace(plain, r"\p{N}", "0")
    return F.transform(
        F.split(plain, "\n"),
        lambda line: F.struct(F.xxhash64(F.trim(line)).alias("hash"), F.char_length(F.trim(line)).alias("size")),
    )


def different_texts(lined: DataFrame) -> DataFrame:
    """One row of ``host, text_hash, lines`` for each different text of a host."""
    return lined.select("host", "text_hash", "lines").dropDuplicates(["host", "text_hash"])


def frequent_lines(texts: DataFrame, most_texts: int = MOST_TEXTS) -> DataFrame:
    """``host, hash`` of lines in more than ``most_texts`` different texts of a host."""
    some = F.array_distinct(F.transform(F.filter("lines", lambda line: line["size"] > 0), lambda line: line["hash"]))
    counted = texts.select("host", F.explode(some).alias("hash")).groupBy("host", "hash").agg(F.count(F.lit(1)).alias("n"))
    return counted.where(F.col("n") > most_texts).select("host", "hash")


def lines_to_remove(texts: DataFrame, frequent: DataFrame) -> DataFrame:
    """Per text with a frequent line: ``host, text_hash``, the lines' ``places`` and how many characters they hold."""
    known = frequent.select(F.col("host").alias("on"), "hash")
    each = texts.select("host", "text_hash", F.posexplode("lines").alias("place", "line")).where("line.size > 0")
    return (
        each.join(known, F.col("host").eqNullSafe(F.col("on")) & (F.col("line.hash") == F.col("hash")))
        .groupBy("host", "text_hash")
        .agg(F.sum("line.size").alias("lost"), F.collect_set("place").alias("places"))
    )


def judge(documents: DataFrame, host: str = "source", most_texts: int = MOST_TEXTS) -> DataFrame:
    """The figures of every text, with ``left``: the share of its characters outside frequent lines.

    Returns ``doc_id, text_hash, host``, the figures, ``left`` and ``places`` (line numbers from 0 to remove; null if
    none). Documents without a host form one group. A text without letters or digits has nothing to lose: ``left`` is 1.
    Equal rows give equal results; an empty table gives an empty result.
    """
    text = F.col("text")
    lined = stored(
        documents.select(
            "doc_id",
            F.col(host).alias("host"),
            F.xxhash64(text).alias("text_hash"),
            text_figures(text).alias("figures"),
            line_hashes(text).alias("lines"),
        ),
        "quality-lines",
    )
    texts = stored(different_texts(lined), "quality-texts")
    removed = lines_to_remove(texts, stored(frequent_lines(texts, most_texts), "frequent-lines"))
    removed = removed.withColumnsRenamed({"host": "on", "text_hash": "of"})
    size = F.aggregate("lines", F.lit(0).cast("long"), lambda total, line: total + line["size"])
    return (
        lined.select("doc_id", "host", "text_hash", "figures.*", size.alias("size"))
        .join(removed, F.col("host").eqNullSafe(F.col("on")) & (F.col("text_hash") == F.col("of")), "left")
        .withColumn("left", F.coalesce(1 - F.try_divide("lost", "size"), F.lit(1.0)))
        .drop("on", "of", "lost", "size")
    )


def without_lines(text: Column, places: Column) -> Column:
    """The text without the lines at ``places``; unchanged where that is null."""

    def rest(lines: Column) -> Column:
        kept = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), places)
        return F.array_join(F.transform(kept, lambda place: F.get(lines, place)), "\n")

    return F.when(places.isNull(), text).otherwise(let(F.split(text, "\n"), rest))


def clean_documents(
    documents: DataFrame, host: str = "source", most_texts: int = MOST_TEXTS, least_left: float = LEAST_LEFT
) -> DataFrame:
    """The documents with frequent lines cut out of their texts, without those that lose too much.

    All other columns stay as they are. Null and empty texts lose nothing and stay.
    """
    judged = judge(documents, host, most_texts).where(F.col("places").isNotNull())
    changes = judged.select(
        F.col("host").alias("__host"), F.col("text_hash").alias("__text"), F.col("left").alias("__left"), F.col("places").alias("__places")
    ).dropDuplicates(["__host", "__text"])
    same = F.col(host).eqNullSafe(F.col("__host")) & (F.xxhash64("text") == F.col("__text"))
    return (
        documents.join(changes, same, "left")
        .where(F.coalesce(F.col("__left") >= least_left, F.lit(True)))
        .withColumn("text", without_lines(F.col("text"), F.col("__places")))
        .select(*documents.columns)
    )

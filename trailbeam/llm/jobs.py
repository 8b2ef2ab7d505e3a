"""Ready-made jobs over a folder of tables, with the parameters they run with in production."""

from __future__ import annotations

import os
import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trailbeam.llm import (
    decontamination,
    fingerprints,
    language,
    licences,
    manifest,
    mixing,
    personal_data,
    quality,
    quality_rules,
    resampling,
    sharding,
    simhash,
    tokens,
)
from trailbeam.llm.tables import read_table, stored
from trailbeam.llm.text import word_count
from trailbeam.session import job_dir

SHARDS = 40
MIX_SHARE = 1.5
MIX_REPEATS = 2
END_OF_DOCUMENT = 2
LEAST_QUALITY = 0.5
RESAMPLED_PERCENT = 5
RESAMPLED_LEAST_WORDS = 20


def word_tokenizer() -> str:
    """Path of the word BPE vocabulary in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def mix_weight() -> Column:
    """Sources weigh 3, 1 and 2 by turns, in code point order."""
    return F.element_at(F.array(F.lit(3), F.lit(1), F.lit(2)), (F.col("source_rank") % 3 + 1).cast("int"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that contain at least four fifths of a benchmark item, with the item and the share."""
    leaks = decontamination.find_leaks(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
    return leaks.select("doc_id", "item_id", "containment")


def mix_sources(spark: SparkSession, folder: str) -> DataFrame:
    """Words that a mix of all sources at their target weights takes from each document."""
    documents = read_table(spark, folder, "documents")
    sizes = stored(documents.select("doc_id", "source", word_count(F.col("text")).alias("size")), "mix-sizes")
    plan = stored(mixing.mixing_plan(sizes, mix_weight(), MIX_SHARE, MIX_REPEATS), "mix-plan")
    targets = plan.select(F.col("source").alias("of"), "source_size", "target")
    return (
        mixing.times_taken(sizes, plan, output="times")
        .join(targets, F.col("source").eqNullSafe(F.col("of")), "left")
        .select(
            "doc_id",
            "size",
            F.coalesce("source_size", F.lit(0)).alias("source_size"),
            F.coalesce("target", F.lit(0.0)).alias("target"),
            (F.col("times") * F.col("size")).alias("taken"),
        )
    )


def shard_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's shard out of 40 with near-equal bytes, and its place in that shard."""
    text = F.coalesce("text", F.lit(""))
    records = stored(
        read_table(spark, folder, "documents").select(
            "doc_id",
            (F.octet_length(text) + 16).cast("long").alias("size"),
            F.crc32(text.cast("binary")).alias("text_crc32"),
            sharding.slot_of(F.col("doc_id")).alias("slot"),
        ),
        "shard-records",
    )
    loads = {row["slot"]: row["bytes"] for row in sharding.slot_loads(records).collect()}  # one row per slot
    maps = job_dir(spark, "slot-maps")
    sharding.write_map(spark, maps, 1, sharding.place_slots(loads, SHARDS))
    return sharding.shard_records(records, sharding.read_map(spark, maps), ["doc_id", "text_crc32", "size"]).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        F.col("position").alias("slot"),
        F.lit(None).cast("int").alias("grown_shard"),
        F.col("slot").alias("virtual_slot"),
    )


def fingerprint_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of every document and of an edited copy whose last third comes from the next document."""
    window = fingerprints.next_in_part()
    text = F.coalesce("text", F.lit(""))
    n_edited = F.floor(F.col("n_chars") / 3).cast("int")
    return (
        fingerprints.with_next(read_table(spark, folder, "documents").select("doc_id", text.alias("text")))
        .withColumn("next_text", F.lead("text").over(window))
        .withColumn("n_chars", F.char_length("text").cast("long"))
        .withColumn(
            "edited",
            F.concat(
                F.substr("text", F.lit(1), (F.col("n_chars") - n_edited).cast("int")),
                F.substr("next_text", F.lit(1), n_edited),
            ),
        )
        .withColumn("own", fingerprints.sketch(F.col("text")))
        .withColumn("next", F.lead("own").over(window))
        .where("not copied")
        .withColumn("changed", fingerprints.sketch(F.col("edited")))
        .select(
            "doc_id",
            "n_chars",
            F.sha2("edited", 256).alias("edited_sha256"),
            fingerprints.encode(F.col("own")).alias("fingerprint"),
            fingerprints.encode(F.col("changed")).alias("edited_fingerprint"),
            fingerprints.likeness(F.col("own"), F.col("changed")).alias("near_edited"),
            fingerprints.likeness(F.col("own"), F.col("next")).alias("near_next"),
        )
    )


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's SimHash over three-word shingles and its near-duplicate group."""
    found = simhash.near_duplicates(read_table(spark, folder, "documents"), shingle_words=3, distance=3)
    return found.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def tokenize_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents as token ids in the block format; return each one's place, length and checksum as stored."""
    output = job_dir(spark, "tokens")
    tokens.write_tokens(read_table(spark, folder, "documents"), output, word_tokenizer(), END_OF_DOCUMENT)
    return tokens.token_spans(tokens.read_tokens(spark, output))


def good_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Labelled documents; good ones are of high quality and not toxic."""
    return read_table(spark, folder, "labels").select("doc_id", ((F.col("quality") == 1) & (F.col("toxic") == 0)).alias("good"))


def judge_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's chance of being good, and whether it is kept."""
    documents = read_table(spark, folder, "documents")
    model = quality.learn_quality(documents, good_labels(spark, folder))
    return quality.score_quality(documents, model).select(
        "doc_id", "quality", (F.col("quality") >= LEAST_QUALITY).alias("keep")
    )


def identify_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's language by filters learned from two thirds of the documents; the others are held out."""
    documents = read_table(spark, folder, "documents").select("doc_id", "text", "lang")
    held_out = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")) % 3 == 1
    filters = language.learn_filters(documents.where(~held_out))
    found = language.identify(documents.select("doc_id", "text", held_out.alias("held_out")), filters)
    return found.select("doc_id", "held_out", "lang_pred", "score")


def licence_notices(spark: SparkSession, folder: str) -> DataFrame:
    """Licence notices in all documents."""
    return licences.scan_licences(read_table(spark, folder, "documents"))


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Spans of personal data in every document, with counts and a digest of those that strict patterns give."""

    def joined(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    base = F.filter("spans", lambda s: s["base"])
    counts = {f"n_{kind}": _count_kind(base, kind) for kind in personal_data.KINDS}
    return personal_data.find_personal_data(read_table(spark, folder, "documents")).select(
        "doc_id",
        *(count.alias(name) for name, count in counts.items()),
        F.sha2(joined(base), 256).alias("base_sha256"),
        joined(F.col("spans")).alias("spans"),
    )


def _count_kind(spans: Column, kind: str) -> Column:
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long")


def resample_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Draw the twentieth of all longer documents that most resembles the benchmark's texts, and rank it."""
    documents, benchmark = read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark")
    return resampling.resample(documents, benchmark, RESAMPLED_PERCENT, RESAMPLED_LEAST_WORDS)


def apply_quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Figures of every document's text, and whether it is long enough, varied enough and not mostly boilerplate."""
    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    return (
        quality_rules.judge(read_table(spark, folder, "documents"))
        .withColumn("base_failed", failed)
        .select(
            "doc_id",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
            "base_failed",
            (~F.col("base_failed") & (F.col("left") >= quality_rules.LEAST_LEFT)).alias("kept"),
            "left",
        )
    )


def seal_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Seal all documents in a manifest, and test it on copies of which a third have their text lower-cased."""

    def digest(text: Column) -> Column:
        return manifest.row_digest([F.col("doc_id"), F.col("source"), F.col("lang"), F.col("n_chars"), text])

    lower = F.translate("text", string.ascii_uppercase, string.ascii_lowercase)
    edited = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 0
    leaves = stored(
        read_table(spark, folder, "documents").select(
            "doc_id",
            F.coalesce(F.concat(F.lit("="), "lang"), F.lit("-")).alias("tree"),
            digest(F.col("text")).alias("digest"),
            F.when(edited, digest(lower)).alias("edited"),
        ),
        "document-digests",
    )
    sealed = manifest.seal(leaves, "doc_id")
    return (
        manifest.fold(sealed, "doc_id", "edited")
        .join(sealed.subroots, "tree")
        .withColumn("root", F.lit(sealed.root))
        .select(
            "doc_id",
            F.col("digest").alias("leaf"),
            "subroot",
            "root",
            "proof_sha256",
            "folded_root",
            (F.col("folded_root") == F.col("root")).alias("verified"),
        )
    )

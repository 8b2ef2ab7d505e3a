"""From raw documents to training tokens.

Each stage takes the session, the documents that the stage before it kept, and the folder of tables with labels and
benchmark items. Its result is written before the next stage reads it, so a failure costs one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trailbeam.llm import decontamination, jobs, mixing, quality, simhash, tokens
from trailbeam.llm.tables import read_table, stored
from trailbeam.llm.text import word_count
from trailbeam.session import job_dir


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality classifier finds more likely bad than good."""
    model = quality.learn_quality(docs, jobs.good_labels(spark, sf_dir))
    judged = quality.score_quality(docs, model, output="__quality")
    return judged.where(F.col("__quality") >= jobs.LEAST_QUALITY).select(*docs.columns)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each near-duplicate group."""
    return simhash.drop_near_duplicates(docs, shingle_words=3, distance=3)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain benchmark items."""
    return decontamination.drop_leaks(docs, read_table(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take from each source what its weight allows; documents of sources short of text come twice."""
    sizes = stored(docs.select("doc_id", "source", word_count(F.col("text")).alias("size")), "mix-sizes")
    return mixing.draw_mix(docs, sizes, jobs.mix_weight(), jobs.MIX_SHARE, jobs.MIX_REPEATS)


def write_token_ids(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Write the mix as token ids and return each document's place in them."""
    output = job_dir(spark, "tokens")
    tokens.write_tokens(docs, output, jobs.word_tokenizer(), jobs.END_OF_DOCUMENT)
    return tokens.token_spans(tokens.read_tokens(spark, output))


STAGES = [
    ("quality classifier", keep_good_documents),
    ("SimHash near-dedup", keep_one_of_each_group),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("mixing sources to target weights", mix_sources),
    ("token-ID / binary output", write_token_ids),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents`` and return the last one's result."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, sf_dir), "stage-" + name.split()[0].lower())
    return STAGES[-1][1](spark, docs, sf_dir)

"""Learning jobs on Spark ML: fill missing change severities from summaries, and score workflow failure risk.

Both train on labelled rows that are not held out and score every row. Held-out rows (id ending in 0 or 1) keep
their labels out of training so accuracy can be measured on them. Models are deterministic functions of their
features, so equal features always get equal predictions.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression, NaiveBayes
from pyspark.ml.feature import HashingTF, IndexToString, OneHotEncoder, RegexTokenizer, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trailbeam.functions import json as J
from trailbeam.operators.audit import lookup_events
from trailbeam.session import shared_dir

SEVERITIES = ("low", "medium", "high", "critical")
MISSING = "(none)"


def held_out(id_col: str) -> F.Column:
    """Rows kept out of training: ids ending in 0 or 1."""
    return F.substring(F.col(id_col), -1, 1).isin("0", "1")


def severity_examples(log: DataFrame) -> DataFrame:
    """Events whose payload summary is a string: ``summary`` (trimmed, lower-cased), ``label`` when known."""
    v = "__v"
    parsed = J.with_parsed(log.select("event_id", "event_data"), "event_data", v)
    rows = parsed.select(
        "event_id",
        J.member_string(v, "summary").alias("raw_summary"),
        J.path_text(v, J.SEVERITY_PATH).alias("severity"),
    ).where(F.col("raw_summary").isNotNull())
    return rows.select(
        "event_id",
        F.lower(F.trim("raw_summary")).alias("summary"),
        F.when(F.col("severity").isin(*SEVERITIES), F.col("severity")).alias("label"),
    )


def classify_missing_severity(log: DataFrame, num_features: int = 1 << 18) -> DataFrame:
    """Predict change severity from the summary for every event with a summary string.

    Multinomial Naive Bayes over hashed unigrams and bigrams of the summary: training is one aggregation over the
    labelled rows, scoring is a map over all rows.
    """
    from pyspark.ml.feature import NGram, SQLTransformer

    examples = severity_examples(log)
    train = examples.where(F.col("label").isNotNull() & ~held_out("event_id"))
    pipeline = Pipeline(
        stages=[
            StringIndexer(inputCol="label", outputCol="y", stringOrderType="alphabetAsc"),
            RegexTokenizer(inputCol="summary", outputCol="words", pattern=r"[^\p{L}\p{N}]+", toLowercase=True),
            NGram(n=2, inputCol="words", outputCol="pairs"),
            SQLTransformer(statement="SELECT *, concat(words, pairs) AS grams FROM __THIS__"),
            HashingTF(inputCol="grams", outputCol="features", numFeatures=num_features),
            NaiveBayes(featuresCol="features", labelCol="y", smoothing=1.0, modelType="multinomial"),
        ]
    )
    model = pipeline.fit(train)
    labels = model.stages[0].labelsArray[0]
    scored = model.transform(examples)
    predicted = IndexToString(inputCol="prediction", outputCol="predicted", labels=list(labels)).transform(scored)
    return predicted.select("event_id", F.col("label").isNotNull().alias("labeled"), "predicted")


FEATURES = ("workflow_type", "event_type", "platform", "severity")


def failure_examples(history: DataFrame, log: DataFrame) -> DataFrame:
    """Recorded runs with their categorical features (missing ones as a category of their own) and label."""
    trigger = lookup_events(log, history, "trigger_event_id").select(
        F.lower("event_id").alias("__key"),
        "event_type",
        "platform",
        J.path_text(J.parse("event_data"), J.SEVERITY_PATH).alias("severity"),
    ).dropDuplicates(["__key"])
    runs = history.select("workflow_id", "workflow_type", "status", F.lower("trigger_event_id").alias("__key"))
    joined = runs.join(trigger, "__key", "left")
    label = F.when(F.col("status") == "failed", 1.0).when(F.col("status") == "completed", 0.0)
    return joined.select(
        "workflow_id",
        *[F.coalesce(F.col(c), F.lit(MISSING)).alias(c) for c in FEATURES],
        label.alias("label"),
    )


def workflow_failure_risk(history: DataFrame, log: DataFrame) -> DataFrame:
    """Probability that each recorded run fails, from logistic regression on one-hot run and trigger features
    (single features and the pair workflow type x severity)."""
    shared_dir(log.sparkSession)
    examples = (
        failure_examples(history, log)
        .withColumn("type_severity", F.concat_ws("|", "workflow_type", "severity"))
        .checkpoint(eager=True)  # every fitting step reads them again
    )
    cats = list(FEATURES) + ["type_severity"]
    train = examples.where(F.col("label").isNotNull() & ~held_out("workflow_id"))
    indexes, vectors = [f"{c}_i" for c in cats], [f"{c}_v" for c in cats]
    stages = [
        StringIndexer(inputCols=cats, outputCols=indexes, handleInvalid="keep"),
        OneHotEncoder(inputCols=indexes, outputCols=vectors, handleInvalid="keep"),
    ]
    stages.append(VectorAssembler(inputCols=vectors, outputCol="features"))
    stages.append(LogisticRegression(featuresCol="features", labelCol="label", regParam=0.01, maxIter=50))
    model = Pipeline(stages=stages).fit(train)
    scored = model.transform(examples)
    return scored.select("workflow_id", vector_to_array("probability")[1].alias("failure_probability"))

"""Judge documents by co-training: one classifier reads the words, another the page's metadata and layout.

Both start from a sample of the labelled documents. In each round either one labels all documents that it is sure about, and
the other learns from the counts of its own features in them, so that words which no labelled document holds get weights
too. Held-out labelled documents then calibrate the two views and weigh them against each other, and the combination scores
every document.
"""

from __future__ import annotations

import re
import zlib
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import ArrayType, IntegerType, StructType

from trailbeam.llm.tables import stored

LABELLED_ROWS = 12_000  # labelled documents that are learned from, at most, up to sampling error
WORD_FEATURES = 2**20  # every word and run of signs has one of these weights, by its hash
ROUNDS = 3
SURE = 0.98
PROVEN = 24  # chi-squared from which a feature counts as tied to a label: chance alone exceeds it once in a million
START = 5  # letters of a word's start; inflected forms share it
PIECE = re.compile(r"[^\W\d_]+|[^\w\s]+")
LEVELS = 16
HASHED = 64

Rows = list[np.ndarray]  # for each document the numbers of the features it has


def text_pieces(text: str | None) -> set[str]:
    """Distinct lower-case words and runs of signs."""
    return set(PIECE.findall((text or "").lower()))


def word_features(text: str | None) -> np.ndarray:
    """Feature numbers of the words and signs, and of word starts that at least 1, 2 or 4 different words share."""
    pieces = text_pieces(text)
    starts = Counter([piece[:START] for piece in pieces if len(piece) > START])
    pieces.update([f"{start} {least}" for start, words in starts.items() for least in (1, 2, 4) if words >= least])
    return np.array([*{zlib.crc32(piece.encode()) % WORD_FEATURES for piece in pieces}], np.int32)


# For each byte: 0 white space and control, 1 capital, 2 other letter (UTF-8 beyond ASCII too), 3 digit, 4 sign.
BYTE_CLASS = np.array(
    [
        2 if byte > 127 else 1 if chr(byte).isupper() else 2 if chr(byte).isalpha() else 3 if chr(byte).isdigit() else 4 * (byte > 32)
        for byte in range(256)
    ],
    np.uint8,
)


def _bucket(name: str | None) -> int:
    return zlib.crc32(name.encode()) % (HASHED - 1) + 1 if name is not None else 0


def page_features(text: str | None, lang: str | None, source: str | None) -> list[int]:
    """Metadata and layout as feature numbers: each measure has one feature for each of 16 levels."""
    raw = (text or "").encode()
    words, lines = raw.split(), raw.split(b"\n")
    size = max(len(raw), 1)
    _, capitals, others, digits, signs = np.bincount(BYTE_CLASS[np.frombuffer(raw, np.uint8)], minlength=5).tolist()
    measures = [
        np.log2(len(raw) + 1) / 20,
        np.log2(len(lines)) / 12,
        3 * len(words) / size,
        len(set(words)) / max(len(words), 1),
        len(set(lines)) / len(lines),
        capitals / max(capitals + others, 1),
        8 * digits / size,
        4 * signs / size,
    ]
    levels = [LEVELS * i + min(LEVELS - 1, int(LEVELS * value)) for i, value in enumerate(measures)]
    first = LEVELS * len(measures)
    return [*levels, first + _bucket(lang), first + HASHED + _bucket(source)]


PAGE_FEATURES = 8 * LEVELS + 2 * HASHED


def fit_view(rows: Rows, labels: np.ndarray, leanings: np.ndarray, steps: int = 150) -> np.ndarray:
    """Logistic regression on yes/no features by gradient steps with per-feature scaling; the last weight is the bias.

    The weights start from ``leanings``, scaled to fit the labels, and are pulled back there; features that no row has stay.
    """
    features, places = np.unique(np.concatenate([np.zeros(0, np.int32), *rows]), return_inverse=True)
    owner = np.repeat(np.arange(len(rows)), [len(row) for row in rows])
    hints = np.bincount(owner, leanings[features][places], len(rows))
    spread = max(hints.std(), 1e-9)
    scale, bias = fit_line(hints[:, None] / spread, labels)
    scale = max(scale, 0) / spread
    origin = np.append(leanings[features] * scale, bias)
    weights, pace = origin.copy(), np.full(len(origin), 1e-8)
    for _ in range(steps):
        margins = np.bincount(owner, weights[places], len(rows)) + weights[-1]
        error = labels - 1 / (1 + np.exp(-np.clip(margins, -30, 30)))
        slope = np.append(np.bincount(places, error[owner], len(features)), error.sum()) / len(rows)
        slope[:-1] -= 1e-4 * (weights - origin)[:-1]
        pace += slope**2
        weights += 0.3 * slope / np.sqrt(pace)
    fitted = np.append(leanings * scale, weights[-1])
    fitted[features] = weights[:-1]
    return fitted


def view_margins(rows: Rows, weights: np.ndarray) -> np.ndarray:
    return np.array([weights[row].sum() for row in rows]) + weights[-1]


def fit_line(inputs: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Logistic regression on a few numbers with a slight pull to zero; the last weight is the bias.

    Steps use the largest curvature there can be, so they never overshoot, also where the labels are perfectly separable.
    """
    table, weights = np.column_stack([inputs, np.ones(len(inputs))]), np.zeros(inputs.shape[1] + 1)
    step = np.linalg.inv(table.T @ table / 4 + 0.1 * np.eye(len(weights)))
    for _ in range(500):
        chance = 1 / (1 + np.exp(-np.clip(table @ weights, -30, 30)))
        weights += step @ (table.T @ (labels - chance) - 0.1 * weights)
    return weights


@dataclass
class CoTrainedModel:
    """Both views' weights, and the line that turns their margins into one chance."""

    text_weights: np.ndarray
    page_weights: np.ndarray
    line: np.ndarray

    def score(self, text: str | None, lang: str | None, source: str | None) -> float:
        margins = _joined(
            view_margins([word_features(text)], self.text_weights),
            view_margins([np.array(page_features(text, lang, source))], self.page_weights),
        )
        return float(1 / (1 + np.exp(-np.clip(margins @ self.line[:-1] + self.line[-1], -30, 30)))[0])


def _joined(text: np.ndarray, page: np.ndarray) -> np.ndarray:
    """Inputs of the combination: both margins and the lower of them, as either view may see a fault alone."""
    text, page = np.clip(text, -20, 20), np.clip(page, -20, 20)
    return np.column_stack([text, page, np.minimum(text, page)])


def co_train(described: DataFrame, text: Rows, page: Rows, labels: np.ndarray) -> CoTrainedModel:
    """Fit both views to labelled rows (1 or 0) and to what each finds in ``described``, the features of all documents.

    The text view weighs only words that are tied to a label, by the labelled rows or else by the page view's labels.
    """
    held_out = np.arange(len(labels)) % 4 == 0
    (text, text_held), (page, page_held) = (
        [[row for row, mine in zip(rows, held_out, strict=True) if mine == part] for part in (False, True)] for rows in (text, page)
    )
    taught = labels[~held_out]
    bad, good = (_document_counts([row for row, mine in zip(text, taught, strict=True) if mine == label]) for label in (0, 1))
    tied = feature_leanings(bad, good)[:-1]
    leanings = [tied, np.zeros(PAGE_FEATURES)]
    for turn in range(ROUNDS + 1):
        weights = [fit_view([row[leanings[0][row] != 0] for row in text], taught, leanings[0]), fit_view(page, taught, leanings[1])]
        margins = [view_margins(rows, found) for rows, found in zip((text_held, page_held), weights, strict=True)]
        if turn < ROUNDS:
            leanings = exchange_labels(described, weights, [fit_line(m[:, None], labels[held_out]) for m in margins])
            leanings[0] = np.where(tied != 0, tied, leanings[0])
    return CoTrainedModel(*weights, fit_line(_joined(*margins), labels[held_out]))


def _document_counts(rows: Rows) -> np.ndarray:
    """Number of rows with each word feature, then of all rows."""
    return np.append(np.bincount(np.concatenate([np.zeros(0, np.int32), *rows]), minlength=WORD_FEATURES), len(rows))


def exchange_labels(described: DataFrame, weights: list[np.ndarray], lines: list[np.ndarray]) -> list[np.ndarray]:
    """Each view labels all documents that it is sure about; return how the other view's features lean in those.

    Tasks add up their documents, so only one row for each feature and task is shuffled, and one for each feature returns.
    """
    shared = described.sparkSession.sparkContext.broadcast((weights, lines))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights, lines = shared.value
        totals = [np.zeros((2, len(view)), np.int64) for view in weights]  # bad and good documents; the last place: all
        for batch in batches:
            found = []
            for name in ("words", "page"):
                lists = batch.column(batch.schema.get_field_index(name))
                owner = np.repeat(np.arange(len(lists)), lists.value_lengths().to_numpy(zero_copy_only=False))
                found.append((lists.flatten().to_numpy(zero_copy_only=False), owner))
            for me, (features, owner) in enumerate(found):
                margins = np.bincount(owner, weights[me][features], batch.num_rows) + weights[me][-1]
                chance = 1 / (1 + np.exp(-np.clip(margins * lines[me][0] + lines[me][1], -30, 30)))
                features, owner = found[1 - me]
                for label, sure in enumerate((chance <= 1 - SURE, chance >= SURE)):
                    np.add.at(totals[1 - me][label], features[sure[owner]], 1)
                    totals[1 - me][label, -1] += sure.sum()
        for view, (bad, good) in enumerate(totals):
            features = np.flatnonzero(bad + good)
            columns = [np.full(len(features), view, np.int32), features.astype(np.int32), bad[features], good[features]]
            yield pa.RecordBatch.from_arrays([pa.array(column) for column in columns], ["view", "feature", "bad", "good"])

    counts = (
        described.select("words", "page")
        .mapInArrow(count, "view int, feature int, bad long, good long")
        .groupBy("view", "feature")
        .agg(F.sum("bad").alias("bad"), F.sum("good").alias("good"))
        .toArrow()  # at most one row for each feature
    )
    shared.destroy()
    views, features, all_bad, all_good = (column.to_numpy() for column in counts.columns)
    leanings = []
    for view, known in enumerate(weights):
        bad, good = np.zeros(len(known)), np.zeros(len(known))
        mine = views == view
        bad[features[mine]], good[features[mine]] = all_bad[mine], all_good[mine]
        leanings.append(feature_leanings(bad, good)[:-1])
    return leanings


def feature_leanings(bad: np.ndarray, good: np.ndarray) -> np.ndarray:
    """Log odds of good for documents with each feature against all documents (the last place); 0 where it may be chance."""
    if not bad[-1] or not good[-1]:
        return np.zeros(len(bad))
    share, seen = good[-1] / (good[-1] + bad[-1]), np.maximum(good + bad, 1)
    proof = (good - share * (good + bad)) ** 2 / (seen * share * (1 - share))
    odds = np.log((good + 2 * share) / (bad + 2 * (1 - share))) - np.log(share / (1 - share))
    return np.where(proof > PROVEN, odds, 0)


def learn_quality(documents: DataFrame, labels: DataFrame) -> CoTrainedModel | None:
    """Learn from ``labels`` (``doc_id, good``); None if they do not name documents of both kinds.

    At most about ``LABELLED_ROWS`` labels are used, chosen by hashed id; the views label all documents for each other.
    """
    known = labels.select("doc_id", F.col("good").cast("int").alias("good")).where("good is not null")
    taught = stored(_sample(known, LABELLED_ROWS), "quality-sample")

    def describe(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame(
                {
                    "doc_id": batch["doc_id"],
                    "words": [word_features(text) for text in batch["text"]],
                    "page": [page_features(*row) for row in zip(batch["text"], batch["lang"], batch["source"], strict=True)],
                }
            )

    features = StructType([documents.schema["doc_id"]]).add("words", ArrayType(IntegerType())).add("page", ArrayType(IntegerType()))
    described = stored(
        documents.select("doc_id", "text", "lang", "source").mapInPandas(describe, features), "quality-features"
    )
    drawn = described.join(taught, "doc_id").withColumn("place", F.xxhash64(F.lit("place"), "doc_id"))
    sample = drawn.toArrow().sort_by("place")  # bounded by the sample of labels; every fourth row is held out
    good = sample["good"].to_numpy()
    if min((good == 1).sum(), (good == 0).sum()) < 8:
        return None
    return co_train(described, _feature_rows(sample["words"]), _feature_rows(sample["page"]), good)


def _feature_rows(lists: pa.ChunkedArray) -> Rows:
    """The lists as parts of one array, not as Python objects, which take many times the memory."""
    joined = lists.combine_chunks()
    return np.split(joined.flatten().to_numpy(), np.cumsum(joined.value_lengths().to_numpy())[:-1])


def _sample(rows: DataFrame, size: int) -> DataFrame:
    share = min(1.0, size / max(rows.count(), 1))
    return rows.where(F.pmod(F.xxhash64(F.lit("sample"), "doc_id"), F.lit(1_000_000)) < share * 1_000_000)


def score_quality(documents: DataFrame, model: CoTrainedModel | None, output: str = "quality") -> DataFrame:
    """Add each document's chance of being good, from its text, language and source; without a model it is 1.

    Nulls in any column are a value like others; a null text counts as empty.
    """
    if model is None:
        return documents.withColumn(output, F.lit(1.0))
    shared = documents.sparkSession.sparkContext.broadcast(model)

    @pandas_udf("double")
    def score(texts: pd.Series, langs: pd.Series, sources: pd.Series) -> pd.Series:
        return pd.Series([shared.value.score(*row) for row in zip(texts, langs, sources, strict=True)], dtype=float)

    return documents.withColumn(output, score("text", "lang", "source"))

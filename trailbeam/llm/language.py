"""Language identification with n-gram filters that answer for all languages at once.

Training keeps, for each language, the character trigrams that are common in it. They fill one table of bitmasks: a
trigram sets its language's bit at three hashed places, so each bit position is a Bloom filter of one language. A
lookup combines the masks at the trigram's three places into the set of languages that contain it. A text's language
is the one that contains most of its trigrams, after the hits that a filter this full gives by chance are taken off.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

LEAST_RATE = 2e-5  # of a language's trigrams; at most 1 / LEAST_RATE trigrams of a language can reach it
LEAST_SHARE = 0.25  # of the rate in the language where the trigram is most common
PLACES = tuple(np.uint64(odd) for odd in (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9))
CHARS_AT_ONCE = 1 << 20
UNKNOWN = "und"


@cache
def _letters() -> np.ndarray:
    return np.array([chr(code).isalpha() for code in range(sys.maxunicode + 1)])


def _trigrams(text: str) -> Iterator[np.ndarray]:
    """Trigrams of lower-case letters as integers, in pieces; anything else is a space, and words start with one."""
    for start in range(0, len(text), CHARS_AT_ONCE):
        piece = f" {text[max(0, start - 2) : start + CHARS_AT_ONCE].lower()} "
        codes = np.frombuffer(piece.encode("utf-32-le", "replace"), "<u4").astype(np.uint64)
        letter = _letters()[codes]
        codes = np.where(letter, codes, np.uint64(32))
        inside = letter[1:-1] & (letter[:-2] | letter[2:])
        yield ((codes[:-2] << np.uint64(42)) | (codes[1:-1] << np.uint64(21)) | codes[2:])[inside]


@dataclass
class LanguageFilters:
    """``masks[word, place]`` has bit ``i`` set if a trigram of the word's ``i``-th language hashes there.

    Each word holds as many consecutive languages as it has bits.
    """

    languages: list[str]
    masks: np.ndarray
    chance: np.ndarray  # per language, how often a trigram it lacks seems to be there

    def predict(self, text: str | None) -> tuple[str, float]:
        """The language and a score from 0 to 1: the winner's hits as a share of its own and the runner-up's."""
        shift = np.uint64(64 - int(np.log2(self.masks.shape[1])))
        bits = 8 * self.masks.itemsize
        hits, total = np.zeros(len(self.languages)), 0
        for grams in _trigrams(text or ""):
            places = [grams * odd >> shift for odd in PLACES]
            for word, masks in enumerate(self.masks):
                found = masks[places[0]]
                for place in places[1:]:
                    found &= masks[place]
                own = hits[word * bits : (word + 1) * bits]
                own += [np.count_nonzero(found & found.dtype.type(1 << i)) for i in range(len(own))]
            total += len(grams)
        if not self.languages or not any(map(str.isalpha, text or "")):
            return UNKNOWN, 0.0
        true = np.clip((hits - total * self.chance) / (1 - self.chance), 0, None)
        best = int(true.argmax())
        rest = np.delete(true, best).max(initial=0.0)
        return self.languages[best], float(true[best] / (true[best] + rest)) if true[best] else 0.0


def trigram_counts(documents: DataFrame) -> DataFrame:
    """``lang, gram, n`` over every text with a language."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for lang, texts in batch.groupby("lang")["text"]:
                waiting, size = [], 0
                for grams in (grams for text in texts for grams in _trigrams(text)):
                    waiting.append(grams)
                    size += len(grams)
                    if size > 4 * CHARS_AT_ONCE:
                        yield _counted(lang, waiting)
                        waiting, size = [], 0
                yield _counted(lang, waiting)

    known = documents.select("lang", "text").where("lang is not null and text is not null")
    return known.mapInPandas(count, "lang string, gram long, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n"))


def _counted(lang: str, grams: list[np.ndarray]) -> pd.DataFrame:
    found, n = np.unique(np.concatenate([np.zeros(0, np.uint64), *grams]), return_counts=True)
    return pd.DataFrame({"lang": lang, "gram": found.astype(np.int64), "n": n})


def learn_filters(documents: DataFrame) -> LanguageFilters:
    """Build the filters from ``text`` and ``lang`` of all given documents; rows without either are left out.

    Any number of languages fits: beyond 64, each place has several mask words. No documents give filters that answer
    ``und``.
    """
    counts = trigram_counts(documents)
    totals = counts.groupBy("lang").agg(F.sum("n").alias("total"))
    rates = counts.join(totals, "lang").withColumn("rate", F.col("n") / F.col("total")).where(F.col("rate") >= LEAST_RATE)
    most = rates.groupBy("gram").agg(F.max("rate").alias("most"))
    common = rates.join(most, "gram").where(F.col("rate") >= LEAST_SHARE * F.col("most"))
    found = common.groupBy("lang").agg(F.collect_list("gram").alias("grams")).toPandas().sort_values("lang")
    languages, grams = found["lang"].tolist(), [np.array(row, np.int64).astype(np.uint64) for row in found["grams"]]
    sizes = [len(row) for row in grams]
    # Languages do not share bits, so from eight on the largest one sets the number of places.
    slots = 1 << max(12, int(8 * min(sum(sizes), 8 * max(sizes, default=0))).bit_length())
    width = next((kind for kind in (np.uint8, np.uint16, np.uint32) if len(languages) <= 8 * kind().nbytes), np.uint64)
    bits = 8 * width().nbytes
    masks, shift = np.zeros((-(-len(languages) // bits), slots), width), np.uint64(64 - int(np.log2(slots)))
    full = np.zeros(len(languages))
    for i, row in enumerate(grams):
        word, bit = masks[i // bits], width(1 << i % bits)
        for odd in PLACES:
            word[row * odd >> shift] |= bit
        full[i] = np.count_nonzero(word & bit) / slots
    return LanguageFilters(languages, masks, full ** len(PLACES))


def identify(documents: DataFrame, filters: LanguageFilters) -> DataFrame:
    """Add ``lang_pred`` and ``score`` from ``text`` alone. Null texts and texts without a letter give ``und`` and 0."""
    shared = documents.sparkSession.sparkContext.broadcast(filters)

    @pandas_udf("lang string, score double")
    def predict(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([shared.value.predict(text) for text in texts], columns=["lang", "score"])

    found = documents.withColumn("__found", predict("text"))
    return found.withColumns({"lang_pred": F.col("__found.lang"), "score": F.col("__found.score")}).drop("__found")

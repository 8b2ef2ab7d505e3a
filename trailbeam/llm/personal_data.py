"""Find personal data: strict patterns, and look-alikes that a boosted tree model accepts from format and context.

Strict patterns with their checks (a card number's Luhn digit, an address's byte range) give the base spans, which
always stay. Loose generators propose overlapping candidates around digits and at-signs. The trees learn what to accept
from base spans rewritten into loose forms: an address spelled out, a telephone number without its plus sign, a card
number with a wrong digit. Ordinary numbers are the counterexamples. So a candidate is judged by its format and context,
and not by whether it passes the strict checks. The scores from which candidates count are set on held-out examples.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from trailbeam.llm.tables import stored

KINDS = ("email", "ip", "card", "phone")
TRAINING_ROWS = 20_000  # examples that the trees are fitted and calibrated on
PRECISION = 0.98  # wanted of accepted examples of each kind
UNCLEAR = 0.8  # chance from which a number is too much like a rewritten span to be a counterexample
FOLDS = 4

LOCAL_CHARS = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]+)+")
IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
NUMBER = re.compile(r"[+(]?[0-9](?:[ ().-]{0,2}[0-9])++")
SPELLED = re.compile(r"[A-Za-z0-9._-]{1,64} ?[\[(]at[\])] ?[A-Za-z0-9-]{1,64}(?:(?:\.| ?[\[(]dot[\])] ?)[A-Za-z0-9-]{1,64})+")

Span = tuple[int, int, int]  # kind, start, end


def passes_luhn(digits: str) -> bool:
    doubled = (sum(divmod(2 * int(digit), 10)) for digit in digits[-2::-2])
    return (sum(map(int, digits[-1::-2])) + sum(doubled)) % 10 == 0


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """Leftmost matches, found from the at-signs: a search from every letter would take quadratic time."""
    done, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > done and text[start - 1] in LOCAL_CHARS:
            start -= 1
        if start < at and (domain := DOMAIN.match(text, at + 1)):
            yield start, domain.end()
            done = domain.end()
        else:
            done = at + 1
        at = text.find("@", done)


def base_spans(text: str) -> list[Span]:
    """Spans that match a strict pattern and pass its check, by start and kind."""
    found = [(0, *span) for span in _emails(text)]
    if any(digit in text for digit in "0123456789"):
        for match in IP.finditer(text):
            if all(len(part.lstrip("0")) <= 3 and int(part.lstrip("0") or 0) <= 255 for part in match[0].split(".")):
                found.append((1, *match.span()))
        for match in CARD.finditer(text):
            digits = match[0].replace(" ", "").replace("-", "")
            if 12 <= len(digits) <= 19 and passes_luhn(digits):
                found.append((2, *match.span()))
        for match in PHONE.finditer(text):
            if 9 <= sum("0" <= char <= "9" for char in match[0]) <= 15:
                found.append((3, *match.span()))
    return sorted(found, key=lambda span: (span[1], span[0]))


def candidates(text: str) -> list[Span]:
    """Loose proposals; one stretch of digits may be proposed as several kinds."""
    found = [(0, *match.span()) for match in SPELLED.finditer(text)] if "at" in text and ("[" in text or "(" in text) else []
    for match in NUMBER.finditer(text):
        digits = sum("0" <= char <= "9" for char in match[0])
        if match[0].count(".") == 3 and digits <= 12:
            found.append((1, *match.span()))
        if 12 <= digits <= 19:
            found.append((2, *match.span()))
        if 7 <= digits <= 15:
            found.append((3, *match.span()))
    return found


def describe(text: str, span: Span) -> list[int]:
    """Format and context of a candidate as integers from 0 to 31; nothing that a strict check looks at."""
    kind, start, end = span
    own, before, after = text[start:end], text[max(0, start - 24) : start], text[end : end + 2]
    groups = [len(group) for group in re.findall("[0-9]+", own)] or [0]
    hints = ("call", "tel", "phone", "card", "pay", "mail", "contact", "ip")
    values = [
        kind,
        end - start,
        sum(groups),
        len(groups),
        max(groups),
        min(groups),
        own.count(" "),
        own.count("-"),
        own.count("."),
        own.startswith("+"),
        "(" in own,
        before[-1:].isalnum() or after[:1].isalnum(),
        before[-1:] in {'"', "'", "=", ":", "#", "$", "/"},
        sum(hint in before.lower() for hint in hints),
    ]
    return [min(31, int(value)) for value in values]


def _loose_form(kind: int, own: str) -> str | None:
    """How a span might be written so that the strict patterns miss it; addresses of machines have no such form."""
    if kind == 0:
        name, _, host = own.partition("@")
        return f"{name} [at] {host.replace('.', ' [dot] ')}"
    if kind == 2:
        return own[:-1] + str((int(own[-1]) + 1) % 10)
    return own[1:] if kind == 3 else None


def examples(text: str, base: list[Span], loose: list[Span]) -> list[list[int]]:
    """Rows of a label and a description: rewritten base spans, and what the text has apart from base spans.

    Spelled addresses count as addresses, since nothing else is written like that; other candidates are numbers.
    """
    covered = {place for _, start, end in base for place in range(start, end)}
    found = [[int(span[0] == 0), *describe(text, span)] for span in loose if covered.isdisjoint(range(*span[1:]))]
    phones = {place for kind, start, end in base if kind == 3 for place in range(start, end)}
    for kind, start, end in base:
        if kind == 2 and not phones.isdisjoint(range(start, end)):
            continue  # digits of a telephone number that pass the card check by chance
        if form := _loose_form(kind, text[start:end]):
            before = text[max(0, start - 40) : start]
            piece = before + form + text[end : end + 40]
            for span in candidates(piece):
                if span[1] < len(before) + len(form) and span[2] > len(before):
                    found.append([int(span[0] == kind), *describe(piece, span)])
    return found


@dataclass
class BoostedTrees:
    """Gradient-boosted trees of fixed depth on small integers, with logistic loss."""

    depth: int = 3
    rounds: int = 30
    rate: float = 0.3
    start: float = 0.0
    trees: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = field(default_factory=list)

    def fit(self, rows: np.ndarray, labels: np.ndarray) -> BoostedTrees:
        n, width = rows.shape
        mean = (labels.sum() + 0.5) / (n + 1)
        self.start, self.trees = float(np.log(mean / (1 - mean))), []
        scores = np.full(n, self.start)
        cells = rows + 32 * np.arange(width)
        for _ in range(self.rounds):
            chance = 1 / (1 + np.exp(-scores))
            slope, bend = labels - chance, chance * (1 - chance)
            node = np.zeros(n, np.int64)
            feature, limit = np.zeros(2**self.depth - 1, np.int64), np.full(2**self.depth - 1, 31)
            for level in range(self.depth):
                nodes, first = 2**level, 2**level - 1
                where = (cells + (32 * width * node)[:, None]).ravel()
                g, h = (
                    np.bincount(where, np.repeat(x, width), nodes * width * 32).reshape(nodes, width, 32).cumsum(2)
                    for x in (slope, bend)
                )
                all_g, all_h = g[:, :, -1:], h[:, :, -1:]
                gain = g**2 / (h + 1) + (all_g - g) ** 2 / (all_h - h + 1) - all_g**2 / (all_h + 1)
                best = gain.reshape(nodes, -1).argmax(1)
                feature[first : first + nodes], limit[first : first + nodes] = best // 32, best % 32
                at = first + node
                node = 2 * node + (rows[np.arange(n), feature[at]] > limit[at])
            leaves = 2**self.depth
            value = self.rate * np.bincount(node, slope, leaves) / (np.bincount(node, bend, leaves) + 1)
            self.trees.append((feature, limit, value))
            scores += value[node]
        return self

    def predict(self, rows: np.ndarray) -> np.ndarray:
        scores, every = np.full(len(rows), self.start), np.arange(len(rows))
        for feature, limit, value in self.trees:
            node = np.zeros(len(rows), np.int64)
            for level in range(self.depth):
                at = 2**level - 1 + node
                node = 2 * node + (rows[every, feature[at]] > limit[at])
            scores += value[node]
        return 1 / (1 + np.exp(-scores))


def acceptance_limit(chances: np.ndarray, labels: np.ndarray, precision: float) -> float:
    """The lowest score from which accepted candidates reach the wanted precision; above 1 if none does."""
    order = np.argsort(-chances, kind="stable")
    right = np.cumsum(labels[order]) / np.arange(1, len(order) + 1)
    last = np.append(chances[order][1:] != chances[order][:-1], True)  # equal scores are accepted together
    good = np.flatnonzero((right >= precision) & last)
    return float(chances[order][good[-1]]) if len(good) else 2.0


def _held_out_chances(rows: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Each example's chance by trees that were fitted without its fold."""
    fold, chances = np.random.default_rng(0).permutation(len(rows)) % FOLDS, np.zeros(len(rows))  # examples may alternate
    for number in range(min(FOLDS, len(rows))):
        chances[fold == number] = BoostedTrees().fit(rows[fold != number], labels[fold != number]).predict(rows[fold == number])
    return chances


def learn_look_alikes(rows: np.ndarray, labels: np.ndarray) -> tuple[BoostedTrees, np.ndarray]:
    """Trees, and for each kind the score from which a candidate is accepted (above 1: none is).

    Some of the ordinary numbers are look-alikes themselves. Where rewritten spans clearly outnumber them, they are left
    out. A kind needs a score that half of its rewritten spans reach; less could be luck.
    """
    limits = np.full(len(KINDS), 2.0)
    if not labels.any():
        return BoostedTrees(), limits
    clear = (labels == 1) | (_held_out_chances(rows, labels) < UNCLEAR)
    rows, labels = rows[clear], labels[clear]
    chances = _held_out_chances(rows, labels)
    for kind in range(len(KINDS)):
        own = rows[:, 0] == kind
        limit = acceptance_limit(chances[own], labels[own], PRECISION)
        if labels[own].any() and 2 * labels[own & (chances >= limit)].sum() >= labels[own].sum():
            # Halfway to the next lower score, as the trees fitted on all examples give slightly different ones.
            # Below one half, a candidate is rather an ordinary number, whatever the precision of those above it allows.
            limits[kind] = max(0.5, (limit + chances[own & (chances < limit)].max(initial=0.0)) / 2)
    return BoostedTrees().fit(rows, labels), limits


def find_personal_data(documents: DataFrame) -> DataFrame:
    """``doc_id, spans``: an array of ``kind, start, end, base`` by start and kind, in code points, end exclusive.

    Every base span is there; further spans (``base`` false) are those the model accepts where no base span overlaps.
    Null and empty texts have none. Kinds without a base span to learn from have no further spans, but spelled addresses do.
    """

    @pandas_udf("rows array<array<int>>, examples array<array<int>>")
    def propose(texts: pd.Series) -> pd.DataFrame:
        """Rows of kind, start, end, whether a base span, whether proposed, then the description; and the examples."""
        found = []
        for text in texts:
            text, rows = text or "", []
            base = base_spans(text)
            loose = candidates(text)
            strict, proposed = set(base), set(loose)
            for span in sorted(strict | proposed, key=lambda span: (span[1], span[0], span[2])):
                rows.append([*span, span in strict, span in proposed, *describe(text, span)])
            found.append(([list(map(int, row)) for row in rows], examples(text, base, loose)))
        return pd.DataFrame(found, columns=["rows", "examples"])

    proposed = stored(documents.select("doc_id", propose("text").alias("found")).select("doc_id", "found.*"), "personal-data")
    taught = proposed.select("doc_id", F.posexplode("examples").alias("place", "row"))
    share = min(1.0, TRAINING_ROWS / max(taught.count(), 1))
    few = taught.where(F.pmod(F.xxhash64("doc_id", "place"), F.lit(1_000_000)) < share * 1_000_000).select("row")
    sample = np.array([row[0] for row in few.limit(2 * TRAINING_ROWS).collect()], np.int64).reshape(-1, 15)
    model, limits = learn_look_alikes(sample[:, 1:], sample[:, 0])

    @pandas_udf("array<array<int>>")
    def decide(proposals: pd.Series) -> pd.Series:
        found = []
        for rows in proposals:
            table = np.array([list(row) for row in rows], np.int64).reshape(-1, 19)
            base = table[table[:, 3] == 1]
            more = table[(table[:, 3] == 0) & (limits[table[:, 0]] <= 1)]
            chances = model.predict(more[:, 5:]) if len(more) else np.zeros(0)
            likest = np.argsort(-chances, kind="stable")
            more = more[likest[chances[likest] >= limits[more[likest, 0]]]]
            kept, taken = base[:, :4].tolist(), np.zeros(table[:, 2].max(initial=0), bool)
            for _, start, end, _ in kept:
                taken[start:end] = True
            for row in more[:, :4].tolist():
                if not taken[row[1] : row[2]].any():
                    taken[row[1] : row[2]] = True
                    kept.append(row)
            found.append(sorted(kept, key=lambda row: (row[1], row[0])))
        return pd.Series(found)

    kind = F.array(*map(F.lit, KINDS))
    return proposed.select("doc_id", decide("rows").alias("rows")).select(
        "doc_id",
        F.transform(
            "rows",
            lambda row: F.struct(
                kind[row[0]].alias("kind"), row[1].alias("start"), row[2].alias("end"), (row[3] == 1).alias("base")
            ),
        ).alias("spans"),
    )

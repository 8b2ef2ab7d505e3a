"""SimHash groups, token output, language, quality, licences and personal data on small odd tables."""

from __future__ import annotations

import os
import random
import re
import tracemalloc
import unicodedata

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.rows import documents, table
from trailbeam.llm import components, language, licences, personal_data, quality, simhash, tokens
from trailbeam.session import job_dir


def expected_groups(prints: dict[int, int], distance: int) -> dict[int, int]:
    root = {i: i for i in prints}
    for a in sorted(prints):
        for b in sorted(prints):
            if bin(prints[a] ^ prints[b]).count("1") <= distance:
                low, high = sorted((root[a], root[b]))
                root = {i: low if r == high else r for i, r in root.items()}
    return root


def test_near_duplicate_groups_match_brute_force(spark):
    rows = documents(spark)
    prints = {row[0]: simhash.simhash(row[1], 3) for row in rows}
    found = {r["doc_id"]: r["component_id"] for r in simhash.near_duplicates(table(spark, rows)).collect()}
    assert found == expected_groups(prints, 3)
    once = simhash.drop_near_duplicates(table(spark, rows + rows[:9]))
    assert sorted(r["doc_id"] for r in once.collect()) == sorted(set(found.values()))
    assert simhash.near_duplicates(table(spark, rows).where("false")).count() == 0


@pytest.mark.parametrize("block", [8, 4096])
def test_links_connect_clusters_of_close_fingerprints(spark, monkeypatch, block):
    monkeypatch.setattr(simhash, "BLOCK", block)
    rng = random.Random(3)
    prints = {rng.getrandbits(64) for _ in range(150)}
    for _ in range(4):  # chains and crowds around a few fingerprints
        near = rng.choice(sorted(prints))
        for _ in range(40):
            near ^= sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 4)))
            prints.add(near)
    signed = [int(np.uint64(p).astype(np.int64)) for p in prints]
    df = spark.createDataFrame([(p,) for p in signed], "fingerprint long")
    roots = {r["node"]: r["root"] for r in components.connected_components(simhash.near_fingerprints(df)).collect()}
    places = dict(enumerate(sorted(signed)))
    expected = expected_groups({i: p & (2**64 - 1) for i, p in places.items()}, 3)
    assert {p: roots.get(p, p) for p in signed} == {places[i]: places[r] for i, r in expected.items()}


def test_long_chain_is_one_component(spark):
    links = spark.range(200).selectExpr("id * 7 % 201 AS a", "(id + 1) * 7 % 201 AS b")
    assert {(r["root"]) for r in components.connected_components(links).collect()} == {0}


def test_boundaries_round_trip():
    rng = np.random.default_rng(1)
    for steps in (rng.integers(1, 9, 1000), np.array([1]), np.array([70_000, 1, 1, 500]), np.ones(600, int)):
        ends = np.cumsum(steps)
        code = tokens.encode_ends(ends)
        assert tokens.decode_ends(code).tolist() == ends.tolist()
        assert [tokens.end_of(code, i) for i in range(len(ends))] == ends.tolist()


def test_token_ids_equal_the_tokenizers(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    odd = ["Don't stop, don't!", "Áé ΣΑΣ. İi", "<|endoftext|> x", "<|ENDOFTEXT|>", "a b\x01c \x85 12,5%", "naïve!! É# ß$ 漢字。", "it's 's", "≠ a"]
    rows = documents(spark)[:80] + [(1000 + i, text, None, None, None, 0, "", 0) for i, text in enumerate(odd)]
    folder = job_dir(spark, "token-test")
    tokens.write_tokens(table(spark, rows), folder, path, 2)
    got = sorted(tuple(r) for r in tokens.token_spans(tokens.read_tokens(spark, folder)).collect())
    from zlib import crc32

    from tokenizers import Tokenizer

    plain, expected, start = Tokenizer.from_file(path), [], 0
    for row in sorted(rows, key=lambda row: row[0]):
        ids = np.array([*plain.encode(row[1] or "", add_special_tokens=False).ids, 2], "<u4")
        expected.append((row[0], start, len(ids), crc32(ids.tobytes())))
        start += len(ids)
    assert got == expected


def test_punctuation_after_letters_of_all_scripts():
    """Made-up words ending in every letter, digit and mark of the basic plane, each with closing punctuation."""
    encode = tokens.WordEncoder(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    rng = random.Random(5)
    letters = [chr(c) for c in range(0x21, 0xFFFF) if unicodedata.category(chr(c))[0] in "LNM"]
    words = [f"{rng.choice(letters)}{letter}{rng.choice('.,;:!?|#$%&*')}" for letter in letters]
    texts = [" ".join(words[start : start + 20]) for start in range(0, len(words), 20)] + ["SON HABERLERİ.", "YENİ, BİLGİ!"]
    for text, found in zip(texts, encode(texts), strict=True):
        plain = encode.tokenizer.encode(text, add_special_tokens=False).ids
        assert np.frombuffer(found, encode.width).tolist() == plain, text


def test_language_of_held_out_documents(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    filters = language.learn_filters(docs.where("doc_id % 3 != 1"))
    found = language.identify(docs.where("doc_id % 3 = 1 and length(text) > 40"), filters).collect()
    assert np.mean([r["lang"] == r["lang_pred"] for r in found]) > 0.97
    assert filters.predict(None) == filters.predict("12 %!") == ("und", 0.0)
    assert language.learn_filters(docs.where("false")).predict("text") == ("und", 0.0)


def test_more_languages_than_a_word_has_bits(spark):
    """Made-up languages, each with its own few syllables."""
    rng, rows = random.Random(4), []
    for number in range(150):
        syllables = ["".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=3)) for _ in range(12)]
        for _ in range(2):
            text = " ".join("".join(rng.choices(syllables, k=2)) for _ in range(200))
            rows.append((len(rows), text, f"l{number:03}", None, None, 0, "", 0))
    docs = table(spark, rows)
    filters = language.learn_filters(docs.where("doc_id % 2 = 0"))
    assert len(filters.languages) == 150
    found = language.identify(docs.where("doc_id % 2 = 1"), filters).collect()
    assert len(found) == 150 and all(r["lang"] == r["lang_pred"] for r in found)


def test_quality_of_held_out_documents(spark, sf001):
    docs, labels = (spark.read.parquet(f"{sf001}/{name}.parquet") for name in ("documents", "labels"))
    labels = labels.selectExpr("doc_id", "quality = 1 AS good")
    model = quality.learn_quality(docs, labels.where("doc_id % 4 != 0"))
    judged = quality.score_quality(docs, model).join(labels.where("doc_id % 4 = 0"), "doc_id").collect()
    assert np.mean([(r["quality"] >= 0.5) == r["good"] for r in judged]) > 0.9
    odd = quality.score_quality(table(spark, documents(spark)), model)
    assert odd.where("quality between 0 and 1").count() == odd.count()
    assert quality.learn_quality(docs, labels.where("false")) is None


def test_quality_learns_words_that_no_labelled_document_holds(spark):
    """Made-up documents: bad ones shout in short lines, some bad ones also hold a word or a kind of word."""
    rng = random.Random(5)
    rows, labels = [], []
    for i in range(1200):
        good, labelled = i % 3 != 0, i < 600
        plain = [f"w{''.join(rng.choices('abcdefgh', k=3))}" for _ in range(40)]
        text = " ".join(plain) if good else "\n".join(word.upper() + "!!" for word in plain)
        if not good and not labelled:
            text += " florbish"
        if good and i % 4 == 0:  # the page looks fine; only word starts tell these apart
            text += "".join(f" grumbel{''.join(rng.choices('abcdefgh', k=5))}" for _ in range(2))
            good = False
        rows.append((i, text, "en", "web", len(text)))
        if labelled:
            labels.append((i, good))
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars int")
    model = quality.learn_quality(docs, spark.createDataFrame(labels, "doc_id long, good boolean"))
    plain = next(text for i, text, *_ in rows if i % 12 == 1)
    clean, unseen, inflected = (model.score(plain + more, "en", "web") for more in ("", " florbish", " grumbelnew grumbelold"))
    assert clean > 0.5 and inflected < 0.5 and unseen < clean


def test_toxic_documents_are_found_among_held_out_ones(spark, sf001):
    docs, labels = (spark.read.parquet(f"{sf001}/{name}.parquet") for name in ("documents", "labels"))
    labels = labels.selectExpr("doc_id", "toxic = 1 AS toxic", "quality = 1 AND toxic = 0 AS good")
    model = quality.learn_quality(docs, labels.where("doc_id % 4 != 0"))
    judged = quality.score_quality(docs.where("lang = 'en'"), model).join(labels.where("doc_id % 4 = 0"), "doc_id").collect()
    assert np.mean([r["quality"] < 0.5 for r in judged if r["toxic"]]) > 0.7
    assert np.mean([r["quality"] >= 0.5 for r in judged if r["good"]]) > 0.97


def test_licence_notices(spark):
    texts = ["Words before. Released under the\nMIT licence? RELEASED UNDER THE MIT LICENSE!! more", None, "", "MIT", "license under the mit " * 3000]
    rows = [(i, text, None, None, None, 0, "", 0) for i, text in enumerate(texts)]
    found = licences.scan_licences(table(spark, rows)).where("doc_id < 4").orderBy("first_word").collect()
    # the first notice spells a word differently: three of its four bigrams match
    assert [(r["doc_id"], r["licence"], r["dice"]) for r in found] == [(0, "MIT", 6 / 7), (0, "MIT", 1.0)]


MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
documentation files (the "Software"), to deal in the Software without restriction, including without limitation the rights
to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to
whom the Software is furnished to do so, subject to the following conditions: The above copyright notice and this
permission notice shall be included in all copies or substantial portions of the Software. THE SOFTWARE IS PROVIDED "AS
IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY,
FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY
CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN
CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."""
BSD = """Redistribution and use in source and binary forms, with or without modification, are permitted provided that the
following conditions are met: 1. Redistributions of source code must retain the above copyright notice, this list of
conditions and the following disclaimer. 2. Redistributions in binary form must reproduce the above copyright notice, this
list of conditions and the following disclaimer in the documentation and/or other materials provided with the
distribution. 3. Neither the name of Example Corp. nor the names of its contributors may be used to endorse or promote
products derived from this software without specific prior written permission. THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT
HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED
WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT OWNER
OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING,
BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION)
HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR
OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE."""
GPL = """# This program is free software: you can redistribute it and/or modify
# it under the terms of the GNU General Public License as published by
# the Free Software Foundation, either version 3 of the License, or
# (at your option) any later version."""


def test_whole_licences_inside_a_long_document(spark):
    filler = " ".join(f"word{i}" for i in range(3000))
    spdx = "// SPDX-License-Identifier: (Zlib OR EUPL-1.2)\n"
    text = filler.join(["", MIT, BSD, GPL, spdx, ""])
    found = licences.scan_licences(table(spark, [(1, text, None, None, None, 0, "", 0)])).orderBy("first_word").collect()
    assert [r["licence"] for r in found] == ["MIT", "BSD-3-Clause", "GPL-3.0", "(Zlib OR EUPL-1.2)"]
    words = re.findall(r"[^\W_]+", text)
    for row, whole in zip(found, (MIT, BSD, GPL, spdx), strict=True):
        size = len(re.findall(r"[^\W_]+", whole))
        assert row["dice"] > 0.9 and abs(row["last_word"] - row["first_word"] + 1 - size) <= 3
        assert not any(word.startswith("word") for word in words[row["first_word"] + 1 : row["last_word"]])


def test_every_whole_text_is_found_as_itself():
    scanner = licences.LicenceScanner(licences.standard_templates(), 0.8)
    for name, text in licences.standard_templates():
        assert {match[0] for match in scanner.scan(f"before it {text} after it")} == {name}


STRICT = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def test_base_spans_equal_plain_patterns():
    """Random strings over the characters that the patterns care about."""
    rng = random.Random(5)
    for _ in range(4000):
        text = "".join(rng.choices("0123456789" * 3 + ".-+@ ()ab%\n", k=rng.randint(0, 60)))
        expected = []
        for kind, (name, pattern) in enumerate(STRICT.items()):
            for match in re.finditer(pattern, text):
                digits = re.sub(r"\D", "", match[0])
                valid = {
                    "email": True,
                    "ip": name == "ip" and all(int(part) <= 255 for part in match[0].split(".")),
                    "card": 12 <= len(digits) <= 19 and personal_data.passes_luhn(digits),
                    "phone": 9 <= len(digits) <= 15,
                }[name]
                if valid:
                    expected.append((kind, *match.span()))
        assert personal_data.base_spans(text) == sorted(expected, key=lambda s: (s[1], s[0])), text
    assert personal_data.passes_luhn("4539578763621486") and not personal_data.passes_luhn("4539578763621487")
    assert personal_data.base_spans("a" * 200_000 + "@" * 1000 + "1" * 200_000) == []


def test_trees_accept_look_alikes(spark):
    """Made-up card numbers: all but a few pass the check digit, so the few that fail it are taken for mistyped."""
    rng, rows = random.Random(2), []
    while len(rows) < 600:
        digits = "".join(rng.choices("0123456789", k=16))
        if personal_data.passes_luhn(digits) or len(rows) % 300 == 299:
            rows.append((len(rows), f"card {digits} paid at {rng.randint(1, 12)}:00", None, None, None, 0, "", 0))
    rows += [(1000 + i, f"number {rng.randint(10**11, 10**12)}-{i} in list", None, None, None, 0, "", 0) for i in range(300)]
    rows += [(5000, None, None, None, None, 0, "", 0), (5001, "", None, None, None, 0, "", 0)]
    found = {r["doc_id"]: r["spans"] for r in personal_data.find_personal_data(table(spark, rows)).collect()}
    assert len(found) == len(rows) and found[5000] == found[5001] == []
    assert all(any(s["base"] for s in found[i]) for i in range(299))
    for i in range(600):
        if not passes_luhn_in(rows[i][1]):
            assert [(s["kind"], s["start"], s["end"], s["base"]) for s in found[i]] == [("card", 5, 21, False)]
    assert not any(found[1000 + i] for i in range(300) if not personal_data.base_spans(rows[600 + i][1]))


def passes_luhn_in(text):
    return personal_data.passes_luhn(text.split()[1])


def test_loose_forms_are_found(spark):
    """Made-up addresses and telephone numbers, some in forms that the strict patterns miss, among ordinary numbers."""
    rng, texts = random.Random(6), []
    for i in range(300):
        phone = f"44 {rng.randint(1000, 9999)} {rng.randint(100000, 999999)}"
        texts += [f"write to user{i}@mail.example or call +{phone} today", f"part {rng.randint(10**8, 10**9)} of the stock list"]
    texts += [f"write to user{i} [at] mail [dot] example today" for i in range(20)]
    before = "write to us@mail.example or call "
    texts += [f"{before}44 {rng.randint(1000, 9999)} {rng.randint(100000, 999999)} today" for _ in range(20)]
    rows = [(i, text, None, None, None, 0, "", 0) for i, text in enumerate(texts)]
    found = {r["doc_id"]: r["spans"] for r in personal_data.find_personal_data(table(spark, rows)).collect()}
    added = {i: [(s["kind"], texts[i][s["start"] : s["end"]]) for s in spans if not s["base"]] for i, spans in found.items()}
    assert {i: added[i] for i in range(600) if added[i]} == {}
    assert all(added[600 + i] == [("email", f"user{i} [at] mail [dot] example")] for i in range(20))
    assert all(added[i] == [("phone", texts[i][len(before) : -6])] for i in range(620, 640) if len(found[i]) - len(added[i]) == 1)
    assert sum(len(added[i]) for i in range(620, 640)) > 10


def test_texts_full_of_numbers_take_linear_time(spark):
    """A made-up text of 60,000 card-like numbers; comparing each with all others would take minutes."""
    cards = " x ".join(f"4{i:015d}" for i in range(60_000))
    found = personal_data.find_personal_data(table(spark, [(1, cards, None, None, None, 0, "", 0)])).first()
    spans = [(s["start"], s["end"]) for s in found["spans"] if s["base"]]
    assert len(spans) == sum(personal_data.passes_luhn(f"4{i:015d}") for i in range(60_000))


def test_label_exchange_needs_little_driver_memory(spark):
    """One document in 4,096 for each 256 features: every feature comes back, as numbers and not as Python objects."""
    words = F.sequence(F.col("id") * 256, F.col("id") * 256 + 255).cast("array<int>")
    described = spark.range(quality.WORD_FEATURES // 256).select(words.alias("words"), F.array(F.col("id").cast("int") % 2).alias("page"))
    weights = [np.zeros(quality.WORD_FEATURES + 1), np.array([-9.0, 9.0, 0.0])]
    tracemalloc.start()
    try:
        text, page = quality.exchange_labels(described, weights, [np.array([1.0, 0.0])] * 2)
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert (len(text), len(page)) == (quality.WORD_FEATURES, 2)
    assert peak < 200e6

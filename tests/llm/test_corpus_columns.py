"""Mixing, sharding, fingerprints and decontamination against plain-Python versions on small odd tables."""

from __future__ import annotations

import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from tests.llm.rows import documents, table
from trailbeam.llm import decontamination, fingerprints, mixing, sharding
from trailbeam.llm.text import word_count
from trailbeam.session import job_dir


def weight():
    return F.element_at(F.array(F.lit(3), F.lit(1), F.lit(2)), (F.col("source_rank") % 3 + 1).cast("int"))


def sizes_of(df):
    return df.select("doc_id", "source", word_count(F.col("text")).alias("size"))


def expected_targets(sizes: dict, share: float, limit: int) -> dict:
    """Share out by weight, cap, and share the excess again until nobody is above the cap."""
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    share_of = {name: (3, 1, 2)[i % 3] for i, name in enumerate(names)}
    got, left, free = dict.fromkeys(names, 0.0), share * sum(sizes.values()), set(names)
    while left > 1e-9 and free:
        total = sum(share_of[n] for n in free)
        for n in free:
            got[n] += left * share_of[n] / total
        left = sum(max(0, got[n] - limit * sizes[n]) for n in free)
        full = {n for n in free if got[n] >= limit * sizes[n]}
        got |= {n: float(limit * sizes[n]) for n in full}
        free -= full
    return got


def test_mix_meets_targets(spark):
    rows = documents(spark, 400)[:400]
    docs = table(spark, rows)
    plan = mixing.mixing_plan(sizes_of(docs), weight())
    size = Counter()
    for row in rows:
        size[row[3]] += len((row[1] or "").split())
    wanted = expected_targets(size, 1.5, 2)
    assert {r["source"]: r["target"] for r in plan.collect()} == pytest.approx(wanted)
    taken = Counter()
    for row in mixing.times_taken(docs, plan).select("source", "text", F.col("taken").alias("n")).collect():
        assert 0 <= row["n"] <= 2
        taken[row["source"]] += row["n"] * len((row["text"] or "").split())
    for source in size:
        assert abs(taken[source] - wanted[source]) <= 120 / 2 + 1  # half the longest document


def test_mix_keeps_columns_and_handles_an_empty_table(spark):
    docs = table(spark, documents(spark))
    mixed = mixing.draw_mix(docs, sizes_of(docs), weight(), 1.5, 2)
    assert mixed.columns == docs.columns and mixed.exceptAll(docs.union(docs)).count() == 0
    none = docs.where("false")
    assert mixing.draw_mix(none, sizes_of(none), weight(), 1.5, 2).count() == 0


def test_slots_balance_and_move_little():
    loads = {slot: 50 + slot * 37 % 101 for slot in range(2000)}
    placed = sharding.place_slots(loads, 10)

    def totals(slot_map):
        total = Counter()
        for slot, shard in slot_map.items():
            total[shard] += loads[slot]
        return total

    assert max(totals(placed).values()) - min(totals(placed).values()) <= 150
    grown = sharding.move_slots(placed, loads, 11)
    assert len(totals(grown)) == 11 and max(totals(grown).values()) <= 1.03 * sum(loads.values()) / 11
    moved = [slot for slot in loads if grown[slot] != placed[slot]]
    assert len(moved) < 2000 / 11 * 1.3 and all(grown[slot] == 10 for slot in moved)
    assert set(sharding.move_slots(grown, loads, 4).values()) == {0, 1, 2, 3}


def test_positions_have_no_gaps_and_maps_keep_versions(spark):
    docs = table(spark, documents(spark)).withColumn("slot", sharding.slot_of(F.col("doc_id"), slots=16))
    folder = job_dir(spark, "slot-map-test")
    sharding.write_map(spark, folder, 1, {slot: slot % 3 for slot in range(16)})
    sharding.write_map(spark, folder, 2, {slot: slot % 2 for slot in range(16)})
    assert {r["shard"] for r in sharding.read_map(spark, folder, 1).collect()} == {0, 1, 2}
    places = defaultdict(list)
    for row in sharding.shard_records(docs, sharding.read_map(spark, folder), ["doc_id"]).collect():
        places[row["shard"]].append(row["position"])
    assert set(places) == {0, 1} and all(sorted(p) == list(range(len(p))) for p in places.values())


def test_likeness_estimates_containment(spark):
    words = [f"w{i * i % 9973}x{i}" for i in range(6000)]
    whole, part, other = " ".join(words), " ".join(words[:1500]), " ".join(reversed(words))
    df = spark.createDataFrame([(whole, part, other, None, "", "a b", "a c")], "whole string, part string, other string, none string, empty string, ab string, ac string")
    sketched = df.select(*[fingerprints.sketch(F.col(c)).alias(c) for c in df.columns])
    near = lambda a, b: fingerprints.likeness(F.col(a), F.col(b))
    got = sketched.select(near("whole", "part"), near("whole", "other"), near("none", "empty"), near("ab", "ac"), near("ab", "ab")).first()
    assert got[0] == 1.0 and tuple(got)[1:] == (0.0, 1.0, 0.0, 1.0)
    merged = fingerprints.merge(F.col("whole"), F.col("other"))
    sizes = sketched.select(F.size(merged), F.size("whole") + F.size("other")).first()
    assert sizes[0] == sizes[1]


def test_short_texts_are_found_inside_long_ones(spark):
    """One rule for all lengths: at most a few of 200 texts of 12 words lose all their hashes."""
    words = [f"w{i}x{i * i % 997}" for i in range(2400)]
    rows = [(" ".join(words[i * 12 : i * 12 + 12]), " ".join(words)) for i in range(200)]
    near = fingerprints.likeness(fingerprints.sketch(F.col("part")), fingerprints.sketch(F.col("whole")))
    found = [row[0] for row in spark.createDataFrame(rows, "part string, whole string").select(near).collect()]
    assert found.count(1.0) >= 195 and set(found) <= {0.0, 1.0}


def test_next_document_follows_descending_ids(spark):
    rows = [(i * i, f"text {i}", None, None, None, 0, "", 0) for i in range(50)]
    laid = fingerprints.with_next(table(spark, rows), ranges=7)
    window = fingerprints.next_in_part()
    pairs = laid.withColumn("next", F.lead("text").over(window)).where("not copied").collect()
    assert len(pairs) == 50
    assert {(p["text"], p["next"]) for p in pairs} == {(f"text {i}", f"text {(i - 1) % 50}") for i in range(50)}


def word_shingles(text):
    words = re.findall(r"[^\W_]+", (text or "").lower())
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def test_leaks_match_brute_force(spark):
    rows = documents(spark)
    source = max((row[1] or "" for row in rows[:60]), key=len).split()
    items = [(0, " ".join(source[:30])), (1, " ".join(source[5:20]).upper() + "!"), (2, "one"), (3, None), (4, "not in any text at all"), (1, "one")]
    filler = [f"q{i}" for i in range(3000)]
    rows += [
        (900, " ".join(filler + source[:30] + filler), "en", "a", None, 0, "", 0),  # inside a long text
        (901, " ".join(filler + source[:28] + filler), "en", "a", None, 0, "", 0),
        (902, " ".join(filler + source[:22] + filler), "en", "a", None, 0, "", 0),  # too little of item 0
        (None, " ".join(source[:30]), None, None, None, 0, "", 0),
    ]
    docs, bench = table(spark, rows), spark.createDataFrame(items, "item_id long, text string")
    expected = set()
    for row in rows:
        for item, text in items:
            wanted = word_shingles(text)
            if wanted and len(wanted & word_shingles(row[1])) / len(wanted) >= 0.8:
                expected.add((row[0], item))
    found = decontamination.find_leaks(docs, bench)
    assert {(r["doc_id"], r["item_id"]) for r in found.collect()} == expected and (900, 0) in expected and (902, 0) not in expected
    kept = decontamination.drop_leaks(docs, bench)
    assert kept.columns == docs.columns
    assert sorted(str(r["doc_id"]) for r in kept.collect()) == sorted(str(r[0]) for r in rows if r[0] not in {d for d, _ in expected})
    assert decontamination.find_leaks(docs, bench.where("false")).count() == 0

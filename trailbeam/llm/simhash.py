"""Near-duplicates by SimHash: fingerprints that differ in few bits, found with a generalised pigeonhole.

The 64 bits are split into parts, bits that tend to agree into the same part. If two fingerprints differ in at most
``d`` bits, then for any split of ``d + 1`` units among the parts some part with ``u`` units differs in fewer than
``u`` bits. Every fingerprint chooses its own split, by dynamic programming on how many others it would meet: a part
whose value is common gets no unit, a rare one gets several. It then looks up the values within reach of its own in
those parts, and each fingerprint met there is checked on all bits.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations
from math import ceil, comb

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from trailbeam.llm.components import connected_components
from trailbeam.llm.tables import stored

BITS = 64
PREFIX_BITS = 16  # part values are counted by so many leading bits, which bounds the table of counts
MEETINGS = 64  # parts are made wide enough that an average value has no more fingerprints than this
BLOCK = 4096  # fingerprints of one part value that are compared at once; larger groups are cut into blocks
HASHES_AT_ONCE = 1 << 16


def simhash(text: str | None, shingle_words: int) -> int:
    """The 64-bit SimHash of a text's word shingles, repeats included; 0 for null and for texts without words."""
    words = (text or "").encode().lower().split()  # on bytes, both methods touch ASCII only
    if not words:
        return 0
    shingles = map(b" ".join, zip(*(words[step:] for step in range(min(shingle_words, len(words)))), strict=False))
    total, ones = max(1, len(words) - shingle_words + 1), np.zeros(BITS, np.int64)
    for start in range(0, total, HASHES_AT_ONCE):
        size = min(HASHES_AT_ONCE, total - start)
        hashes = np.fromiter((xxhash.xxh64_intdigest(next(shingles), 42) for _ in range(size)), "<u8", size)
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * ones > total, bitorder="little").view("<u8")[0])


def with_fingerprint(documents: DataFrame, shingle_words: int = 3, output: str = "fingerprint") -> DataFrame:
    """Add the SimHash of ``text`` as a signed 64-bit integer."""

    @pandas_udf("long")
    def fingerprint(texts: pd.Series) -> pd.Series:
        return pd.Series([simhash(text, shingle_words) for text in texts], dtype="uint64").astype("int64")

    return documents.withColumn(output, fingerprint("text"))


def group_bits(prints: DataFrame, parts: int) -> list[list[int]]:
    """Split the bit positions into parts of near-equal width with correlated bits together."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        both, total = np.zeros((BITS, BITS)), 0
        for batch in batches:
            values = batch["fingerprint"].to_numpy().view(np.uint64)
            for start in range(0, len(values), HASHES_AT_ONCE):
                part = np.ascontiguousarray(values[start : start + HASHES_AT_ONCE])
                bits = np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").astype(np.float32)
                both += bits.T @ bits
                total += len(part)
        cells = np.append(both.ravel(), total).astype(np.int64)
        yield pd.DataFrame({"cell": np.arange(len(cells)), "n": cells})

    counts = prints.select("fingerprint").mapInPandas(count, "cell int, n long").groupBy("cell").agg(F.sum("n"))
    cells = np.zeros(BITS * BITS + 1)
    for cell, n in counts.collect():  # one row per pair of bits
        cells[cell] = n
    joint = cells[:-1].reshape(BITS, BITS) / max(1, cells[-1])
    mean = joint.diagonal()
    spread = np.sqrt(np.maximum(mean * (1 - mean), 1e-9))
    alike = np.abs(joint - np.outer(mean, mean)) / np.outer(spread, spread)
    free, groups = set(range(BITS)), []
    for left in range(parts, 0, -1):
        group = [min(free)]
        free.discard(group[0])
        while len(group) < ceil((len(free) + len(group)) / left):
            group.append(max(free, key=lambda bit: (alike[bit, group].sum(), -bit)))
            free.discard(group[-1])
        groups.append(group)
    return groups


def part_values(fingerprints: np.ndarray, group: list[int]) -> np.ndarray:
    """The bits of one part, the first of them leading."""
    values = np.zeros(len(fingerprints), np.int64)
    for bit in group:
        values = values << 1 | (fingerprints >> np.uint64(bit) & np.uint64(1)).astype(np.int64)
    return values


def expected_meetings(counts: np.ndarray, width: int, units: int) -> np.ndarray:
    """For 0 to ``units`` units: how many fingerprints a lookup meets, by the leading bits of its part value."""
    bits = int(np.log2(len(counts)))
    within = np.zeros((units, len(counts)))
    if units:
        within[0] = counts
    for bit in range(bits):
        flipped = np.arange(len(counts)) ^ (1 << bit)
        within[1:] += within[:-1, flipped].copy()
    rest, cost = width - bits, np.zeros((units + 1, len(counts)))
    for unit in range(1, units + 1):
        near = sum(within[d] * comb(rest, k) for d in range(unit) for k in range(unit - d)) / 2.0**rest
        cost[unit] = near + sum(comb(width, k) for k in range(unit))  # a lookup costs about as much as a meeting
    return cost


def allocate(costs: list[np.ndarray], distance: int) -> np.ndarray:
    """Split ``distance + 1`` units among the parts at least cost. ``costs[part][unit, row]``; returns [part, row]."""
    rows = costs[0].shape[1]
    best = np.full((distance + 2, rows), np.inf)
    best[0] = 0
    choices = []
    for cost in costs:
        options = np.full((distance + 2, distance + 2, rows), np.inf)  # [units so far, units here, row]
        for total in range(distance + 2):
            for here in range(min(total, len(cost) - 1) + 1):
                options[total, here] = best[total - here] + cost[here]
        choices.append(options.argmin(1))
        best = options.min(1)
    left, units = np.full(rows, distance + 1), np.zeros((len(costs), rows), np.int64)
    for part in range(len(costs) - 1, -1, -1):
        units[part] = choices[part][left, np.arange(rows)]
        left = left - units[part]
    return units


def _links_of_bin(rows: pd.DataFrame, distance: int) -> pd.DataFrame:
    """Compare lookups with the fingerprints of the same block and return links that join what is within reach."""
    rows = rows.sort_values(["lookup", "block"], kind="stable")
    block, prints = rows["block"].to_numpy(), rows["fingerprint"].to_numpy()
    split = int((~rows["lookup"]).sum())
    first = np.searchsorted(block[:split], block[split:], "left")
    met = np.searchsorted(block[:split], block[split:], "right") - first
    ends = np.cumsum(met)
    left = right = np.zeros(0, np.int64)
    start, at_once = 0, 1 << 22
    while start < len(met):
        done = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, done + at_once, "right")))
        size = met[start:stop]
        who = np.repeat(np.arange(start, stop), size)
        offset = np.arange(size.sum()) - np.repeat(ends[start:stop] - size - done, size)
        a, b = prints[split + who], prints[first[who] + offset]
        near = (a > b) & (np.bitwise_count((a ^ b).view(np.uint64)) <= distance)
        left, right = spanning_links(np.append(left, a[near]), np.append(right, b[near]))
        start = stop
    return pd.DataFrame({"a": left, "b": right})


def spanning_links(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """As many links as needed to keep the same nodes connected: each node to the smallest of its component."""
    nodes, places = np.unique(np.append(a, b), return_inverse=True)
    x, y, root = places[: len(a)], places[len(a) :], np.arange(len(nodes))
    while True:
        x, y = root[x], root[y]
        apart = x != y
        if not apart.any():
            break
        x, y = x[apart], y[apart]
        np.minimum.at(root, np.maximum(x, y), np.minimum(x, y))
        while (root[root] != root).any():
            root = root[root]
    moved = np.flatnonzero(root != np.arange(len(nodes)))
    return nodes[moved], nodes[root[moved]]


def near_fingerprints(prints: DataFrame, distance: int = 3) -> DataFrame:
    """Links ``a, b`` between distinct fingerprints, enough to connect all that differ in ``distance`` bits or fewer.

    ``prints`` has one row per distinct ``fingerprint``. Of the links inside a large group only a spanning set is
    given. Groups that share a part value are compared in blocks of bounded size, however large they are.
    """
    spark = prints.sparkSession
    rows = prints.count()
    parts = next((p for p in (4, 3) if rows <= MEETINGS << (BITS // p)), 2)
    groups = group_bits(prints, parts)

    def prefixes(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            values = batch["fingerprint"].to_numpy().view(np.uint64)
            for part, group in enumerate(groups):
                found, n = np.unique(part_values(values, group) >> (len(group) - PREFIX_BITS), return_counts=True)
                yield pd.DataFrame({"part": part, "prefix": found, "n": n})

    counts = np.zeros((parts, 1 << PREFIX_BITS))
    table = prints.mapInPandas(prefixes, "part int, prefix long, n long").groupBy("part", "prefix").agg(F.sum("n"))
    for part, prefix, n in table.collect():  # at most 65,536 rows per part
        counts[part, prefix] = n
    costs = [expected_meetings(counts[i], len(group), distance + 1) for i, group in enumerate(groups)]
    shared = spark.sparkContext.broadcast(np.stack(costs).astype(np.float32))

    def cells(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        flips = [_flips(len(group), distance) for group in groups]
        for batch in batches:
            for start in range(0, len(batch), HASHES_AT_ONCE // 4):
                prints_here = batch["fingerprint"].to_numpy()[start : start + HASHES_AT_ONCE // 4]
                values = [part_values(prints_here.view(np.uint64), group) for group in groups]
                leading = [v >> (len(g) - PREFIX_BITS) for v, g in zip(values, groups, strict=True)]
                units = allocate([shared.value[i][:, v] for i, v in enumerate(leading)], distance)
                for part, value in enumerate(values):
                    cell = value | part << 60
                    yield pd.DataFrame({"cell": cell, "fingerprint": prints_here, "lookup": False})
                    for unit in range(1, distance + 2):
                        who = np.flatnonzero(units[part] == unit)
                        if len(who):
                            reach = flips[part][: sum(comb(len(groups[part]), k) for k in range(unit))]
                            near = (cell[who, None] ^ reach).ravel()
                            again = np.repeat(prints_here[who], len(reach))
                            yield pd.DataFrame({"cell": near, "fingerprint": again, "lookup": True})

    placed = stored(prints.select("fingerprint").mapInPandas(cells, "cell long, fingerprint long, lookup boolean"), "cells")
    loads = placed.groupBy("cell").agg(
        F.ceil(F.count_if("lookup") / BLOCK).alias("lookup_blocks"), F.ceil(F.count_if(~F.col("lookup")) / BLOCK).alias("blocks")
    )
    large = stored(loads.where("(blocks > 1 or lookup_blocks > 1) and blocks > 0 and lookup_blocks > 0"), "large-cells")
    own = lambda n: F.pmod(F.xxhash64("fingerprint"), F.coalesce(n, F.lit(1)))
    every = lambda n: F.explode(F.sequence(F.lit(0).cast("long"), F.coalesce(n, F.lit(1)) - 1))
    at = placed.join(large, "cell", "left")
    lookups = at.where("lookup").select("*", own(F.col("lookup_blocks")).alias("i"), every(F.col("blocks")).alias("j"))
    stock = at.where("not lookup").select("*", every(F.col("lookup_blocks")).alias("i"), own(F.col("blocks")).alias("j"))
    bins = max(2 * int(spark.conf.get("spark.sql.shuffle.partitions")), ceil(rows * 2 * parts / 50_000))
    return (
        lookups.union(stock)
        .select("fingerprint", "lookup", F.xxhash64("cell", "i", "j").alias("block"))
        .groupBy(F.pmod("block", F.lit(bins)).alias("bin"))
        .applyInPandas(lambda rows: _links_of_bin(rows, distance), "a long, b long")
    )


def _flips(width: int, distance: int) -> np.ndarray:
    """Masks that change up to ``distance`` bits of a part value, fewest bits first."""
    return np.array([sum(1 << b for b in bits) for k in range(distance + 1) for bits in combinations(range(width), k)])


def near_duplicates(
    documents: DataFrame, shingle_words: int = 3, distance: int = 3, carry: tuple[str, ...] = ()
) -> DataFrame:
    """Give each row of ``doc_id, text`` its group: ``doc_id, fingerprint, component_id, root`` and the carried columns.

    Fingerprints link at ``distance`` or fewer differing bits, and a group is all that links reach. ``component_id``
    is the smallest ``doc_id`` of the group. Null, empty and wordless texts share fingerprint 0 and link like others.
    Null ids stay null and do not name a group unless it has no other id. ``root`` is a fingerprint that names the group
    whatever its ids are. An empty table gives no rows.
    """
    rows = stored(with_fingerprint(documents.select("doc_id", "text", *carry), shingle_words).drop("text"), "fingerprints")
    prints = stored(
        rows.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"), F.count(F.lit(1)).alias("n")), "distinct-prints"
    )
    linked = stored(connected_components(near_fingerprints(prints, distance)), "linked-prints")
    grouped = prints.join(linked.withColumnRenamed("node", "fingerprint"), "fingerprint", "left")
    root = F.coalesce("root", "fingerprint").alias("root")
    heads = grouped.where("root is not null").groupBy("root").agg(F.min("first_id").alias("component_id"))
    groups = (
        grouped.where("n > 1 or root is not null")  # all other documents are alone
        .select("fingerprint", "first_id", root)
        .join(heads, "root", "left")
        .select("fingerprint", "root", F.coalesce("component_id", "first_id").alias("component_id"))
    )
    return rows.join(stored(groups, "print-groups"), "fingerprint", "left").select(
        "doc_id",
        "fingerprint",
        F.coalesce("component_id", "doc_id").alias("component_id"),
        F.coalesce("root", "fingerprint").alias("root"),
        *carry,
    )


def drop_near_duplicates(documents: DataFrame, shingle_words: int = 3, distance: int = 3) -> DataFrame:
    """Keep one document of each group, the one with the smallest id, with all its columns.

    Rows with equal or null ids are told apart by their text, and of rows equal in both one stays.
    """
    keys = ("__row", "__text")
    keyed = documents.withColumns({"__row": F.xxhash64("doc_id", "text"), "__text": F.xxhash64("text")})
    groups = near_duplicates(keyed, shingle_words, distance, keys)
    first = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", *keys)).alias("first")
    kept = stored(groups.groupBy("root").agg(first).select("first.__row", "first.__text"), "kept-documents")
    copy = F.row_number().over(Window.partitionBy(*keys).orderBy("__row"))
    return keyed.join(kept, [*keys], "left_semi").withColumn("__copy", copy).where("__copy = 1").select(*documents.columns)

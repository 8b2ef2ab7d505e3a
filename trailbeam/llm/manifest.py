"""A Merkle manifest of a table: one root digest that changes with any row, and proofs for single rows.

Rows are leaves, grouped into trees (such as one for each language) and ordered within them. Runs of eight neighbouring
nodes are joined by one digest, level by level, up to a tree's root; the trees' roots are joined in the same way. The
work is cut into aligned blocks of 4,096 nodes, four levels at a time, so no task holds more than a block and each round
leaves 4,096 times fewer nodes.

Trees are persistent: a changed row gives a new version of its block that copies the row's ancestors and shares all
other nodes. From the block's top, the version continues along the ancestors above, which every block carries with it.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce
from hashlib import sha256
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trailbeam.llm.ordering import numbered
from trailbeam.llm.tables import stored

RUN = 8
BLOCK_LEVELS = 4
NODES = "tree string, position long, digest string, height int"
ABOVE = "tree string, position long, above array<struct<left:string,right:string>>"
SIDES = pa.list_(pa.struct([("left", pa.string()), ("right", pa.string())]))


def row_digest(values: list[Column]) -> Column:
    """SHA-256 over a row's values: each as its UTF-8 length, a colon and its text, or ``-`` for null."""
    texts = [value.cast("string") for value in values]
    parts = [F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-")) for text in texts]
    return F.sha2(F.concat(*parts), 256)


def digest_of(text: str) -> str:
    return sha256(text.encode()).hexdigest()


class Node(NamedTuple):
    """A digest and the nodes it joins. Nodes never change, so versions of a tree can share them."""

    digest: str
    below: tuple[Node, ...] = ()


def join(nodes: tuple[Node, ...]) -> Node:
    return Node(digest_of("".join(node.digest for node in nodes)), nodes)


def grow(digests: list[str], levels: int) -> Node:
    """The top node over at most ``8 ** levels`` neighbouring digests."""
    nodes = [Node(digest) for digest in digests]
    for _ in range(levels):
        nodes = [join(tuple(nodes[start : start + RUN])) for start in range(0, len(nodes), RUN)]
    return nodes[0]


def path(place: int, levels: int) -> list[int]:
    """The turns from a block's top down to a place in it."""
    return [place // RUN**level % RUN for level in reversed(range(levels))]


def version(top: Node, turns: list[int], digest: str) -> Node:
    """The tree with another digest at the end of ``turns``: copies of the ancestors, and all other nodes shared."""
    if not turns:
        return Node(digest)
    turn = turns[0]
    changed = version(top.below[turn], turns[1:], digest)
    return join((*top.below[:turn], changed, *top.below[turn + 1 :]))


def sides(top: Node, turns: list[int]) -> list[tuple[str, str]]:
    """What stands left and right of the path's nodes in their runs, from the bottom up."""
    found = []
    for turn in turns:
        digests = [node.digest for node in top.below]
        found.append(("".join(digests[:turn]), "".join(digests[turn + 1 :])))
        top = top.below[turn]
    return found[::-1]


def _block(table: pa.Table) -> tuple[pa.Table, Node, int]:
    """A block's rows in order, its tree, and how many levels that tree has."""
    rows = table.sort_by("position")
    levels = min(BLOCK_LEVELS, rows["height"][0].as_py())
    return rows, grow(rows["digest"].to_pylist(), levels), levels


def _top(table: pa.Table) -> pa.Table:
    rows, top, levels = _block(table)
    position, height = rows["position"][0].as_py() // RUN**BLOCK_LEVELS, rows["height"][0].as_py() - levels
    return pa.table({"tree": rows["tree"][:1], "position": [position], "digest": [top.digest], "height": pa.array([height], pa.int32())})


def _block_of(position: str = "position") -> Column:
    return F.shiftright(position, 3 * BLOCK_LEVELS)


def _layers(nodes: DataFrame, name: str) -> list[DataFrame]:
    """The nodes with their trees' ``height``, then the tops of their blocks and so on, down to one node per tree."""
    last = nodes.groupBy("tree").agg(F.max("position").alias("last"))
    digits = F.length(F.conv(F.col("last").cast("string"), 10, RUN))
    heights = stored(last.select("tree", F.when(F.col("last") > 0, digits).otherwise(0).alias("height")), f"{name}-heights")
    layers = [nodes.join(heights, "tree")]
    highest = heights.agg(F.max("height")).first()[0] or 0
    for _ in range(0, highest, BLOCK_LEVELS):
        blocks = layers[-1].select("tree", "position", "digest", "height").groupBy("tree", _block_of().alias("block"))
        layers.append(stored(blocks.applyInArrow(_top, NODES), f"{name}-nodes"))
    return layers


def _with_sides(layers: list[DataFrame], tops: DataFrame, name: str) -> DataFrame:
    """Extend ``above``, the sides of a node's path to the root, from ``tops`` down through ``layers``."""

    def extend(nodes: pa.Table, parent: pa.Table) -> pa.Table:
        rows, top, levels = _block(nodes)
        beyond = [(side["left"], side["right"]) for side in parent["above"][0].as_py()]
        size = RUN**BLOCK_LEVELS
        found = [sides(top, path(place.as_py() % size, levels)) + beyond for place in rows["position"]]
        above = pa.array([[{"left": a, "right": b} for a, b in one] for one in found], SIDES)
        return pa.table({"tree": rows["tree"], "position": rows["position"], "above": above})

    for nodes in reversed(layers):
        blocks = nodes.select("tree", "position", "digest", "height").groupBy("tree", _block_of().alias("block"))
        tops = stored(blocks.cogroup(tops.groupBy("tree", "position")).applyInArrow(extend, ABOVE), f"{name}-sides")
    return tops


@dataclass
class Manifest:
    """``root``, the digest of everything (null for an empty table); ``subroots``: ``tree, subroot``; ``leaves``:
    the given rows with their place; ``above``: for each block of leaves, the sides of its path to the root."""

    root: str | None
    subroots: DataFrame
    leaves: DataFrame
    above: DataFrame


def seal(leaves: DataFrame, order: str) -> Manifest:
    """Build the manifest of ``leaves``: ``tree`` (not null), ``digest``, the ``order`` column and any others.

    Trees are joined in the order of their names' bytes. Rows equal in ``order`` follow by digest, so repeated rows give
    one fixed root as well.
    """
    placed = numbered(leaves, "tree", [F.col(order).asc_nulls_first(), F.col("digest")], "manifest-leaves")
    lower = _layers(placed, "manifest")
    subroots = lower[-1].select("tree", F.col("digest").alias("subroot"))
    named = subroots.select(F.lit("").alias("tree"), F.col("tree").alias("name"), F.col("subroot").alias("digest"))
    upper = _layers(stored(numbered(named, "tree", [F.col("name")], "manifest-trees"), "manifest-tops"), "manifest-top")
    top = upper[-1].select("digest").first()
    nothing = F.array().cast("array<struct<left:string,right:string>>").alias("above")
    trees = _with_sides(upper[:-1], upper[-1].select("tree", "position", nothing), "manifest-top")
    names = upper[0].select("tree", "position", "name")
    tops = trees.join(names, ["tree", "position"]).select(F.col("name").alias("tree"), F.lit(0).cast("long").alias("position"), "above")
    return Manifest(top and top["digest"], subroots, lower[0], _with_sides(lower[1:-1], tops, "manifest"))


def fold(manifest: Manifest, key: str, changed: str) -> DataFrame:
    """The root that each row would give if its digest were ``changed`` (null: unchanged) and all others stayed.

    Returns ``key, tree, digest, proof_sha256, folded_root``. The proof is the SHA-256 of the digests beside the row's
    path, from the bottom up and from left to right; it doesn't depend on ``changed``.
    """

    def prove(leaves: pa.Table, parent: pa.Table) -> pa.Table:
        rows, top, levels = _block(leaves)
        beyond = [(side["left"], side["right"]) for side in parent["above"][0].as_py()]
        upper = "".join(left + right for left, right in beyond)
        proofs, roots = [], []
        for place, own, new in zip(*(rows[name].to_pylist() for name in ("position", "digest", changed)), strict=True):
            turns = path(place % RUN**BLOCK_LEVELS, levels)
            proofs.append(digest_of("".join(left + right for left, right in sides(top, turns)) + upper))
            changed_top = version(top, turns, own if new is None else new)
            roots.append(reduce(lambda node, side: digest_of(side[0] + node + side[1]), beyond, changed_top.digest))
        return pa.table({key: rows[key], "tree": rows["tree"], "digest": rows["digest"], "proof_sha256": proofs, "folded_root": roots})

    kind = manifest.leaves.schema[key].dataType.simpleString()
    wanted = manifest.leaves.select(key, "tree", "position", "digest", "height", changed)
    blocks = wanted.groupBy("tree", _block_of().alias("block")).cogroup(manifest.above.groupBy("tree", "position"))
    return blocks.applyInArrow(prove, f"`{key}` {kind}, tree string, digest string, proof_sha256 string, folded_root string")

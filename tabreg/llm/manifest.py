"""Merkle manifest of a dataset: one root digest vouches for every row.

Rows become leaves, in the order of their key, of one tree for each group; the roots of all groups are the leaves of
a last tree. Two neighbouring nodes hash to their parent; a node without neighbour hashes alone.

Each tree is written as an append log. A builder takes an aligned range of 1,024 leaves and appends every node as
soon as all leaves below it are there, children before parents. A node's place in the log then follows from the sizes
of the subtrees before it, so a proof reads the neighbours of a leaf's ancestors at known places and needs no index.
The roots of the ranges are the leaves of the next tier, up to a single root.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tabreg.llm.shared_folder import stored

#: Levels of a tree that one builder writes.
LEVELS = 10
GROUPS = "groups"
SEGMENT = pa.schema([("tree", pa.string()), ("place", pa.int64()), ("leaves", pa.int64()), ("first", pa.int64()), ("height", pa.int32()), *((name, pa.list_(pa.string())) for name in ("nodes", "keys", "claims"))])


def row_digest(columns: list[str], changed: dict[str, Column] | None = None) -> Column:
    """SHA-256 of a row: each value with its length in bytes before it, ``-`` for null. ``changed`` replaces values."""
    parts = []
    for name in columns:
        text = (changed or {}).get(name, F.col(name)).cast("string")
        parts.append(F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-")))
    return F.sha2(F.concat(*parts), 256)


def _hash(*digests: str) -> str:
    return hashlib.sha256("".join(digests).encode()).hexdigest()


def log_position(level: int, index: int, leaves: int) -> int:
    """Place in the log of node ``index`` of ``level`` in a tree of so many leaves."""
    first = index << level
    before = 2 * first - first.bit_count()
    if first + (1 << level) <= leaves:
        return before + (2 << level) - 2
    return before + sum(-(-(leaves - first) >> k) for k in range(level + 1)) - 1


def append_nodes(leaves: list[str], height: int) -> list[str]:
    """All nodes of a tree in the order in which they are complete; the root comes last."""
    log, waiting = [], [""] * height
    for i, node in enumerate(leaves):
        log.append(node)
        for level in range(height):
            if i >> level & 1:
                node = _hash(waiting[level], node)
            elif i == len(leaves) - 1:
                node = _hash(node)
            else:
                waiting[level] = node
                break
            log.append(node)
    return log


def siblings(log: list[str], index: int, leaves: int, height: int) -> list[str]:
    """What stands left and right of a leaf and of each ancestor below the root, from the bottom up; empty for nothing."""
    path = []
    for level in range(height):
        at = index >> level
        path.append(log[log_position(level, at - 1, leaves)] if at & 1 else "")
        path.append(log[log_position(level, at + 1, leaves)] if not at & 1 and (at + 1) << level < leaves else "")
    return path


def fold(leaf: str, path: list[str]) -> str:
    """The root that follows from a leaf and its path."""
    for left, right in zip(path[::2], path[1::2]):
        leaf = _hash(left, leaf, right)
    return leaf


class Manifest(NamedTuple):
    """Log segments of the groups' trees and of the tree above them, lowest tier first."""

    groups: list[DataFrame]
    top: list[DataFrame]


def _numbered(leaves: DataFrame, order: list[str]) -> DataFrame:
    """Add ``place``, each leaf's number within its tree, and ``leaves``, the size of the tree.

    Rows are dealt by range and sorted where they are; only the number of rows a partition and tree is summed up.
    Equal rows may be dealt to several partitions.
    """
    keys = ["tree", *order, "node", "tie"]
    rows = leaves.withColumn("tie", F.monotonically_increasing_id()).repartitionByRange(*keys).sortWithinPartitions(*keys)
    rows = stored(rows.drop("tie").withColumn("at", F.monotonically_increasing_id()), "leaves").withColumn("part", F.shiftright("at", 33))
    parts = rows.groupBy("tree", "part").agg(F.min("at").alias("first"), F.count("*").alias("n"))
    tree = Window.partitionBy("tree")
    parts = parts.select("tree", "part", "first", (F.sum("n").over(tree.orderBy("part")) - F.col("n")).alias("before"), F.sum("n").over(tree).alias("leaves"))
    return rows.join(parts, ["tree", "part"]).withColumn("place", F.col("at") - F.col("first") + F.col("before"))


def _tiers(numbered: DataFrame, levels: int) -> list[DataFrame]:
    """Write the log of every tree, tier by tier; a builder writes ``levels`` levels above its leaves."""

    def build(block: pa.Table) -> pa.Table:
        block = block.sort_by("place")
        tree, first, leaves = (block[name][0].as_py() for name in ("tree", "place", "leaves"))
        height = min(levels, (leaves - 1).bit_length())
        log = append_nodes(block["node"].to_pylist(), height)
        row = (tree, first >> levels, leaves, first, height, log, block["key"].to_pylist(), block["claim"].to_pylist())
        return pa.Table.from_batches([_batch([row], SEGMENT)])

    tiers, rows = [], numbered.select("tree", "place", "leaves", "node", "key", "claim")
    while True:
        segments = rows.groupBy("tree", F.shiftright("place", levels).alias("block")).applyInArrow(build, from_arrow_schema(SEGMENT))
        tiers.append(stored(segments, "manifest"))
        if (tiers[-1].agg(F.max("leaves")).first()[0] or 0) <= 1 << levels:
            return tiers
        above = F.shiftright(F.col("leaves") + (1 << levels) - 1, levels)
        none = F.lit(None).cast("string")
        rows = tiers[-1].select("tree", "place", above.alias("leaves"), F.element_at("nodes", -1).alias("node"), none.alias("key"), none.alias("claim"))


def write_manifest(leaves: DataFrame, levels: int = LEVELS) -> Manifest:
    """Build the trees over ``leaves``: ``group``, ``key``, ``leaf``, the row's digest, and perhaps ``claim``.

    A claim is a digest that somebody states for the row, to be checked later. Groups are ordered by name as UTF-8
    bytes, keys by value, null first; rows of the same key are ordered by digest. No rows give empty logs.
    """
    claim = F.col("claim") if "claim" in leaves.columns else F.lit(None).cast("string")
    tree = F.coalesce(F.concat(F.lit("="), F.col("group").cast("string")), F.lit("-"))
    rows = stored(leaves.select(tree.alias("tree"), "key", F.col("leaf").alias("node"), claim.alias("claim")), "digests")
    groups = _tiers(_numbered(rows, ["key"]).withColumn("key", F.col("key").cast("string")), levels)
    roots = groups[-1].select(F.lit(GROUPS).alias("tree"), F.col("tree").alias("key"), F.element_at("nodes", -1).alias("node"), F.lit(None).cast("string").alias("claim"))
    return Manifest(groups, _tiers(_numbered(roots, ["key"]), levels))


def _leaves(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[dict, list[tuple[int, str, list[str]]]]]:
    """Each log segment with its leaves: number, digest and path to the root above all trees."""
    for batch in batches:
        for row in range(batch.num_rows):
            segment = batch.slice(row, 1).to_pylist()[0]
            log, n, height = segment["nodes"], len(segment["keys"]), segment["height"]
            yield segment, [(i, log[log_position(0, i, n)], siblings(log, i, n, height) + segment["path"]) for i in range(n)]


def _batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    return pa.record_batch([pa.array(column, field.type) for column, field in zip(zip(*rows), schema)], schema=schema)


def _place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Paths of a tier's leaves, which are the segments of the tier below."""
    for segment, leaves in _leaves(batches):
        yield _batch([(segment["tree"], segment["first"] + i, segment["subroot"], segment["root"], path) for i, _, path in leaves], PLACED)


def _enter(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Paths of the groups' roots, the leaves of the tree above them."""
    for segment, leaves in _leaves(batches):
        yield _batch([(segment["keys"][i], 0, leaf, segment["root"], path) for i, leaf, path in leaves], PLACED)


def _prove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for segment, leaves in _leaves(batches):
        root, rows = segment["root"], []
        for i, leaf, path in leaves:
            folded = fold(segment["claims"][i] or leaf, path)
            rows.append((segment["keys"][i], leaf, segment["subroot"], root, _hash(*path), folded, folded == root))
        yield _batch(rows, CHECKED)


PLACED = pa.schema([("tree", pa.string()), ("place", pa.int64()), ("subroot", pa.string()), ("root", pa.string()), ("path", pa.list_(pa.string()))])
CHECKED = pa.schema([*((name, pa.string()) for name in ("key", "leaf", "subroot", "root", "proof", "folded_root")), ("verified", pa.bool_())])


def _descend(tiers: list[DataFrame], above: DataFrame, last: Callable, schema: pa.Schema) -> DataFrame:
    """Carry the paths of the trees' roots down all ``tiers``; ``last`` handles the leaves of the lowest."""
    for tier in reversed(tiers[1:]):
        above = tier.join(above, ["tree", "place"]).mapInArrow(_place, from_arrow_schema(PLACED))
    return tiers[0].join(above, ["tree", "place"]).mapInArrow(last, from_arrow_schema(schema))


def check_claims(manifest: Manifest) -> DataFrame:
    """Prove every row against the root: the digest of its proof, and the root that follows from its claim.

    Returns ``key`` as text, ``leaf``, ``subroot`` (its group's root), ``root``, ``proof`` (digest of all neighbours on
    its path), ``folded_root`` and ``verified``. Rows without a claim are folded from their leaf.
    """
    path = F.array().cast("array<string>").alias("path")
    above = manifest.top[-1].select("tree", "place", F.lit("").alias("subroot"), F.element_at("nodes", -1).alias("root"), path)
    groups = _descend(manifest.top, above, _enter, PLACED)
    return _descend(manifest.groups, groups, _prove, CHECKED)

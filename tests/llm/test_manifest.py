"""The dataset manifest against trees built level by level."""

from __future__ import annotations

import hashlib

import pytest
from pyspark.sql import functions as F

from tabreg.llm.manifest import append_nodes, check_claims, fold, log_position, row_digest, siblings, write_manifest

SCHEMA = "id bigint, name string, lang string, place int"


def _hash(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def _levels(nodes: list[str]) -> list[list[str]]:
    levels = [nodes]
    while len(levels[-1]) > 1:
        levels.append([_hash(*levels[-1][i : i + 2]) for i in range(0, len(levels[-1]), 2)])
    return levels


def _neighbours(levels: list[list[str]], i: int) -> list[str]:
    found = []
    for nodes in levels[:-1]:
        found += nodes[i ^ 1 : (i ^ 1) + 1]
        i //= 2
    return found


@pytest.mark.parametrize("n", [1, 2, 3, 5, 8, 13, 64, 77])
def test_log_places_follow_from_sizes(n):
    leaves = [_hash(str(i)) for i in range(n)]
    levels = _levels(leaves)
    log = append_nodes(leaves, len(levels) - 1)
    assert sorted(log) == sorted(node for nodes in levels for node in nodes)
    for level, nodes in enumerate(levels):
        assert [log[log_position(level, i, n)] for i in range(len(nodes))] == nodes
    for i, leaf in enumerate(leaves):
        path = siblings(log, i, n, len(levels) - 1)
        assert [side for side in path if side] == _neighbours(levels, i) and fold(leaf, path) == log[-1]


def test_manifest_proves_rows_and_finds_false_claims(spark):
    langs = ["en"] * 45 + ["de"] * 7 + [None] * 3 + ["ä"] + [""] * 5
    rows = [(i, None if i % 5 == 0 else f"n{i}é", lang, i) for i, lang in enumerate(langs)] + [(None, "a", "en", 1), (3, "n3é", "en", 3)]
    table = spark.createDataFrame(rows, SCHEMA)
    digest = row_digest(["id", "name"])
    claim = F.when(F.col("id") % 6 == 0, row_digest(["id", "name"], {"name": F.lit("forged")}))
    leaves = table.select(F.col("lang").alias("group"), F.col("id").alias("key"), digest.alias("leaf"), claim.alias("claim"), "place")
    got = check_claims(write_manifest(leaves, levels=2)).collect()

    text = lambda v: "-" if v is None else f"{len(str(v).encode())}:{v}"
    groups = {}
    for i, name, lang, _ in rows:
        groups.setdefault(lang, []).append((-1 if i is None else i, _hash(text(i), text(name))))
    names = sorted(groups, key=lambda x: (x is not None, (x or "").encode()))
    trees = {lang: _levels([leaf for _, leaf in sorted(groups[lang])]) for lang in names}
    top = _levels([trees[lang][-1][0] for lang in names])
    want = []
    for k, lang in enumerate(names):
        for i, (key, leaf) in enumerate(sorted(groups[lang])):
            proof = _hash(*_neighbours(trees[lang], i), *_neighbours(top, k))
            want.append((str(key) if key >= 0 else "", leaf, trees[lang][-1][0], top[-1][0], proof, key < 0 or key % 6 != 0))
    assert sorted((r["key"] or "", r["leaf"], r["subroot"], r["root"], r["proof"], r["verified"]) for r in got) == sorted(want)
    assert all((r["folded_root"] == r["root"]) == r["verified"] for r in got)


def test_no_rows_make_an_empty_manifest(spark):
    leaves = spark.createDataFrame([], "group string, key bigint, leaf string")
    assert check_claims(write_manifest(leaves)).count() == 0

"""Runs found by minimizers against a scan of all periods."""

from __future__ import annotations

import hashlib
from fractions import Fraction

import numpy as np

from tabreg.llm.periodic_runs import collapse_runs, run_report

SCHEMA = "doc_id bigint, text string, runs int, period string"


def _plain_runs(words: list[str]) -> list[tuple[int, int, int]]:
    found = {}
    for q in range(1, len(words) // 4 + 1):
        i = 0
        while i + q < len(words):
            j = i
            while j + q < len(words) and words[j] == words[j + q]:
                j += 1
            if j > i and j - i + q >= max(6, 4 * q):
                found.setdefault((i, j - i + q), q)
            i = max(j, i + 1)
    return sorted(((start, length, q) for (start, length), q in found.items()), key=lambda r: (r[0], r[2]))


def _texts() -> list[str | None]:
    """Made-up texts of few or many words, with loops of short and long periods, side by side and nested."""
    rng = np.random.default_rng(11)
    texts = [None, "", " \t", "a", "a a a a a", "a a a a a a", "a b " * 3, "a b " * 4, "é " * 900, ("a a a a a a b " * 9).strip()]
    for i in range(150):
        words = [str(w) for w in rng.integers(0, (2, 4, 60)[i % 3], rng.integers(1, 700))]
        for _ in range(rng.integers(0, 3)):
            start = int(rng.integers(0, len(words)))
            period = int(rng.integers(1, max(2, (len(words) - start) // 3)))
            end = int(rng.integers(start, len(words))) + 1
            words[start:end] = [words[start + k % period] for k in range(end - start)]
        texts.append("  ".join(words))
    return texts


def test_runs_match_a_scan_of_all_periods(spark):
    texts = _texts()
    docs = spark.createDataFrame([(i or None, t, 1, "x") for i, t in enumerate(texts)], SCHEMA)
    got = {r["doc_id"] or 0: r for r in collapse_runs(docs).collect()}
    report = {r["doc_id"] or 0: r for r in run_report(docs).collect()}
    assert len(got) == len(report) == len(texts)
    for i, text in enumerate(texts):
        words = (text or "").split()
        runs = _plain_runs(words)
        dropped = {k for start, length, q in runs for k in range(start + q, start + length)}
        kept = " ".join(w for k, w in enumerate(words) if k not in dropped)
        assert got[i]["n_words"] == len(words) and [tuple(r) for r in got[i]["runs"]] == runs and got[i]["text"] == kept
        best = max(runs, key=lambda r: (Fraction(r[1], r[2]), -r[0], -r[2]), default=None)
        want = (len(runs), *(best or [None] * 3), best and 1000 * best[1] // best[2])
        listed = "".join(f"{a},{b},{c}\n" for a, b, c in runs)
        assert tuple(report[i])[1:] == (*want, hashlib.sha256(listed.encode()).hexdigest(), hashlib.sha256(kept.encode()).hexdigest())


def test_no_rows_have_no_runs(spark):
    assert collapse_runs(spark.createDataFrame([], SCHEMA)).count() == 0

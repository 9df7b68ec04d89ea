"""Adaptive limits of the quality rules against a plain version, on made-up texts of unlike sources."""

import math
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from tabreg.llm.quality_rules import BIN, LEAN, REACH, UPPER, fit_limits, judge_quality

SCHEMA = "doc_id bigint, text string, lang string, source string"
WORD = r"[^\x20\x09-\x0D]+"


@pytest.fixture(scope="module")
def texts():
    rng = np.random.default_rng(8)
    out = []
    for i in range(900):
        source = "prose" if i % 3 else ("code" if i % 6 else None)
        words = ["".join(rng.choice(list("abcdefgé"), rng.integers(2, 12 if source == "code" else 7))) for _ in range(rng.integers(60, 160))]
        if source == "code":
            words = [w + "&" * int(rng.random() < 0.2) for w in words]
        if i % 50 == 1:  # junk: symbols everywhere, far more than any source has
            words = [f"$%{w}<>#" for w in words]
        lines = [" ".join(words[k : k + 10]) for k in range(0, len(words), 10)]
        if i % 50 == 4:
            lines += lines[:4] * 2
        out.append((i, "\n".join(lines), "en" if i % 2 else "de", source))
    return [*out, (900, None, "en", "prose"), (901, "", None, None), (902, "few words", "xx", "lone"), (5, *out[5][1:])]


def plain_measures(text):
    words = re.findall(WORD, text or "")
    lines = [x for x in (text or "").split("\n") if re.search(WORD, x)]
    windows = Counter(zip(words, words[1:], words[2:]))
    covered = {k + j for k, w in enumerate(zip(words, words[1:], words[2:])) if windows[w] > 1 for j in range(3)}
    counts = (sum(map(len, words)), sum(c in "#*$%&|<>" for c in text or ""), len(lines) - len(set(lines)), len(covered))
    shares = [counts[0] / max(1, len(words)), max(0, counts[1] - 1) / max(1, len(words)), len(covered) / max(1, len(words)), max(0, counts[2] - 1) / max(1, len(lines))]
    return len(words), counts, shares, len(words) < 50 or 2 * len(covered) > len(words)


def plain_limit(values):
    binned = sorted(math.exp(round(math.log(v) / BIN) * BIN) if v else 0.0 for v in values)
    at = lambda share: binned[max(0, math.ceil(share * len(binned)) - 1)]
    return at(0.5) + REACH * (at(UPPER) - at(0.5))


def test_counts_and_verdicts_equal_a_plain_version(spark, texts):
    measured = [(i, lang, source, *plain_measures(text)) for i, text, lang, source in texts]
    groups = defaultdict(list)
    for _, lang, source, _, _, shares, failed in measured:
        if not failed:
            for key in ((lang, source), lang, "corpus"):
                groups[key].append(shares)
    lean = lambda values, k, outer: (len(values) * plain_limit([v[k] for v in values]) + LEAN * outer) / (len(values) + LEAN)
    limits = {key: [lean(groups[key], k, lean(groups[key[0]], k, plain_limit([v[k] for v in groups["corpus"]]))) for k in range(4)] for key in groups if isinstance(key, tuple)}
    wanted = sorted((i, n, *counts, failed, not failed and all(v <= limit for v, limit in zip(shares, limits[lang, source]))) for i, lang, source, n, counts, shares, failed in measured)
    docs = spark.createDataFrame(texts, SCHEMA).repartition(7)
    found = judge_quality(docs).select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")
    assert sorted(map(tuple, found.collect())) == wanted
    kept = {row[0] for row in wanted if row[-1]}
    assert not kept & {i for i in range(900) if i % 50 == 1}
    assert len(kept) > 0.9 * 900


def test_limits_differ_where_texts_do(spark):
    rows = [("en", source, scale * (1 + i / 500), i % 7 / 70 * scale, 0.01 * i / 500, 0.0, False) for source, scale in (("a", 1.0), ("b", 3.0)) for i in range(500)]
    measured = spark.createDataFrame(rows, "lang string, source string, word_length double, symbols_per_word double, repeated_words double, repeated_lines double, base_failed boolean")
    a, b = fit_limits(measured).orderBy("__source").collect()
    assert a["max_word_length"] < b["max_word_length"] and a["max_symbols_per_word"] < b["max_symbols_per_word"]
    assert a["max_repeated_words"] == b["max_repeated_words"] > 0 == a["max_repeated_lines"]

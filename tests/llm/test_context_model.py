"""The word model against a plain version that keeps the whole tree in one dictionary."""

from __future__ import annotations

import math
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tabreg.llm.context_model import DISCOUNT, score_texts

SCHEMA = "doc_id bigint, text string, block int, n string"


class _PlainTree:
    def __init__(self, texts: list[list[str]], depth: int):
        self.counts = Counter(tuple(t[i - k : i + 1]) for t in texts for i in range(len(t)) for k in range(min(i, depth) + 1))
        self.words = Counter(w for t in texts for w in t[1:])
        self.depth, self.total = depth, sum(self.words.values())
        self.own = {}
        for k in range(1, depth + 1):
            for gram in [g for g in self.counts if len(g) == k + 1 and self.counts[g] > 1]:
                n, share, base = self.counts[gram[:-1]], (self.counts[gram] - DISCOUNT) / self.counts[gram[:-1]], self.listed(gram[1:])
                if share > base and self.counts[gram] * math.log(share / base) - n * (share - base) > math.log(len(self.words) + 1):
                    self.own.setdefault(gram[:-1], {})[gram[-1]] = share

    def root(self, word: str) -> float:
        return (self.words[word] + 1) / (self.total + len(self.words) + 1)

    def listed(self, gram: tuple) -> float:
        """Share of the longest context of ``gram`` that has one for its last word, unscaled."""
        for k in range(len(gram) - 1):
            if gram[-1] in self.own.get(gram[k:-1], {}):
                return self.own[gram[k:-1]][gram[-1]]
        return self.root(gram[-1])

    def chance(self, context: tuple, word: str) -> float:
        if not context:
            return self.root(word)
        own = self.own.get(context, {})
        if word in own:
            return own[word]
        rest = (1 - sum(own.values())) / (1 - sum(self.chance(context[1:], w) for w in own))
        return rest * self.chance(context[1:], word)


def _tokens(text: str | None) -> list[str]:
    return ["<start>", *re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")), "<end>"]


@pytest.mark.parametrize("depth", [2, 3])
def test_scores_match_a_plain_tree(spark, depth):
    rng = np.random.default_rng(3)
    phrases = [" ".join(rng.choice(list("abcdefghijklmnopqrstuvwxyzé"), 4)) for _ in range(12)]
    # Made-up texts of recurring phrases, with a long one, copies, nulls and odd blanks.
    texts = [" ".join(rng.choice(phrases, rng.integers(1, 30))) for _ in range(80)] + [None, "", " \n", "New \x0b A", " ".join(phrases * 40)]
    texts += texts[:3]
    rows = [(i if i else None, t, i, "x") for i, t in enumerate(texts)]
    learn = F.coalesce("doc_id", F.lit(0)) % 4 != 1
    scored, totals = score_texts(spark.createDataFrame(rows, SCHEMA), learn, depth, block_tokens=400)
    tree = _PlainTree([_tokens(t) for i, t in enumerate(texts) if i % 4 != 1], depth)
    assert (totals.training, totals.distinct) == (tree.total, len(tree.words)) and tree.own
    for context in list(tree.own)[:50]:
        assert sum(tree.chance(context, w) for w in [*tree.words, "<unseen>"]) == pytest.approx(1)
    got = {r["doc_id"] or 0: r for r in scored.collect()}
    assert len(got) == len(texts)
    for i, text in enumerate(texts):
        tokens = _tokens(text)
        assert got[i]["n_tokens"] == len(tokens) - 1 and got[i]["n_known"] == sum(w in tree.words for w in tokens[1:])
        assert got[i]["base_score"] == pytest.approx(sum(math.log10(tree.root(w)) for w in tokens[1:]))
        assert got[i]["score"] == pytest.approx(sum(math.log10(tree.chance(tuple(tokens[max(0, k - depth) : k]), tokens[k])) for k in range(1, len(tokens))))


def test_no_rows_and_no_training_texts(spark):
    none, totals = score_texts(spark.createDataFrame([], SCHEMA), F.lit(True))
    assert none.count() == 0 and totals.training == 0
    scored, _ = score_texts(spark.createDataFrame([(1, "a b", 0, "")], SCHEMA), F.lit(None).cast("boolean"))
    assert scored.first()["score"] == 0

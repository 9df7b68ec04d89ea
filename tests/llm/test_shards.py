"""How the mixture's blocks and documents spread over shards, at sizes of large corpora."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from tabreg.llm.mixing import MAX_BLOCKS, SHARD_WORDS, plan_mixture, shard_groups, split_quotas


@pytest.mark.parametrize("words", [10**6, 10**9, 16 * 10**10, 16 * 10**12])
def test_every_leaf_gets_its_share_of_each_source(words):
    blocks = min(MAX_BLOCKS, max(1, words // 50_000))
    groups, parts = shard_groups(words, blocks)
    assert words / SHARD_WORDS <= groups * parts + 1 <= 1.1 * words / SHARD_WORDS + 2
    quotas = np.array([blocks - blocks // 2 - blocks // 5, blocks // 2, blocks // 5])
    leaves = split_quotas(quotas, groups, np.random.default_rng(1))
    assert leaves.sum(0).tolist() == quotas.tolist() and leaves.sum(1).min() >= min(blocks, 20)
    assert np.abs(leaves / leaves.sum(1, keepdims=True) - quotas / blocks).max() < 0.45


def test_more_shards_than_leaves(spark):
    text = F.concat_ws(" ", F.array_repeat(F.lit("word"), 500))
    docs = spark.range(4000).select(F.col("id").alias("doc_id"), text.alias("text"), F.when(F.col("id") % 4 == 0, "a").otherwise("b").alias("source"))
    plan = plan_mixture(docs, shard_words=50_000).persist()
    placed = plan.select("doc_id", "source", F.explode("shards").alias("shard"))
    rows = placed.groupBy("shard").count().collect()
    assert len(rows) == 40 == 1 + max(r["shard"] for r in rows)
    assert min(r["count"] for r in rows) > 30
    assert plan.agg(F.sum(F.size("shards"))).first()[0] == placed.count()

"""Quality classifier by importance resampling.

Two generative models count hashed character n-grams: one of target texts, one of the corpus to be filtered. The log ratio of
their probabilities, summed over a short passage, says how much more likely the passage is in target text. A
document weighs what its worst passage weighs, so one insult isn't outvoted by a long page around it. Gumbel
noise on the log weights and a top-k make the kept documents a sample without replacement by weight.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabreg.llm.shared_folder import stored
from tabreg.llm.textspans import BYTE_BASE, as_bytes, join_texts, mix, slices

NGRAM = 4
PASSAGE = 16
BUCKET_BITS = 18
CHUNK = 1 << 12
#: Groups of tasks whose counts are added up first, so that no task reads those of all others.
TASK_GROUPS = 64
#: Added to both counts of an n-gram, so that rare ones say little and those common in one model only say much.
SMOOTHING = 1.0
#: Share of labelled target documents that the cut of the log weight may lose.
TARGET_LOSS = 0.002
#: Parts of the targets; each is weighed without its own counts, as new text would be, to find the cut.
PARTS = 8


def _features(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Bucket of each n-gram, and where each text's n-grams begin (with the end last)."""
    data, offsets = join_texts(texts)
    n = max(len(data) - NGRAM + 1, 0)
    h = np.zeros(n, np.uint64)
    for j in range(NGRAM):
        h = h * np.uint64(BYTE_BASE) + data[j : j + n] + np.uint64(1)
    return (mix(h) >> np.uint64(64 - BUCKET_BITS)).astype(np.int32), np.minimum(offsets, n)


def fit_log_ratios(docs: DataFrame, targets: DataFrame) -> np.ndarray:
    """Log of target to raw probability for each bucket, from all targets, then without each ``part`` (1 to PARTS).

    The ``text`` of all ``docs`` is raw text.

    Each task adds up its counts and sends them in chunks. These are added by groups of tasks, then over all groups;
    the driver gets one total a bucket.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros((PARTS + 1, 1 << BUCKET_BITS), np.int64)
        for batch in batches:
            parts = batch["part"].to_numpy()
            for begin, part in slices(as_bytes(batch["text"])):
                buckets, offsets = _features(part)
                of_part = np.repeat(parts[begin : begin + len(part)], np.diff(offsets))
                for k in np.unique(of_part):
                    totals[k] += np.bincount(buckets[of_part == k], minlength=1 << BUCKET_BITS)
        if totals.any():
            chunks = totals.reshape(PARTS + 1, -1, CHUNK).transpose(1, 0, 2)
            yield pa.record_batch([pa.array(range(len(chunks)), pa.int32()), pa.array([x.tobytes() for x in chunks], pa.binary())], names=["chunk", "counts"])

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = {}
        for batch in batches:
            for chunk, counts in zip(batch["chunk"].to_pylist(), batch["counts"]):
                totals[chunk] = totals.get(chunk, 0) + np.frombuffer(counts.as_buffer(), np.int64)
        yield pa.record_batch([pa.array(totals, pa.int32()), pa.array([x.tobytes() for x in totals.values()], pa.binary())], names=["chunk", "counts"])

    text = F.col("text").cast("string").alias("text")
    both = docs.select(text, F.lit(0).alias("part")).union(targets.select(text, "part"))
    schema = "chunk int, counts binary"
    counts = both.mapInArrow(count, schema).withColumn("tasks", F.spark_partition_id() % TASK_GROUPS)
    grouped = counts.repartition("chunk", "tasks").select("chunk", "counts").mapInArrow(add, schema)
    rows = grouped.repartition("chunk").mapInArrow(add, schema).collect()
    totals = np.zeros((PARTS + 1, 1 << BUCKET_BITS))
    for chunk, counts in rows:
        totals[:, chunk * CHUNK : (chunk + 1) * CHUNK] = np.frombuffer(counts, np.int64).reshape(PARTS + 1, CHUNK)
    raw, target = totals[0], totals[1:].sum(0)
    expected = lambda c: raw * (c.sum() / max(raw.sum(), 1))
    return np.array([np.log((c + SMOOTHING) / (expected(c) + SMOOTHING)) for c in (target, *(target - totals[1:]))], np.float32)


def _worst_passages(texts: list[bytes], log_ratio: np.ndarray) -> np.ndarray:
    """Least sum over PASSAGE neighbouring n-grams of each text; shorter texts are one passage."""
    buckets, offsets = _features(texts)
    total = np.append(0, np.cumsum(log_ratio[buckets], dtype=np.float64))
    out = total[offsets[1:]] - total[offsets[:-1]]
    long = np.flatnonzero(np.diff(offsets) > PASSAGE)
    if len(long):
        sums = np.append(total[PASSAGE:] - total[:-PASSAGE], np.inf)
        cuts = np.column_stack([offsets[long], offsets[long + 1] - PASSAGE + 1]).ravel()
        out[long] = np.minimum.reduceat(sums, np.minimum(cuts, len(sums) - 1))[::2]
    return out


def log_weight(docs: DataFrame, log_ratio: np.ndarray) -> Column:
    """Log weight of each whole text; null and empty texts weigh 0, as nothing speaks for or against them."""
    shared = docs.sparkSession.sparkContext.broadcast(log_ratio)  # of fixed size

    @F.arrow_udf("double")
    def weigh(column: pa.Array) -> pa.Array:
        texts = as_bytes(column)
        found = np.concatenate([np.zeros(0), *(_worst_passages(part, shared.value) for _, part in slices(texts))])
        found[[not x for x in texts]] = 0
        return pa.array(found.round(6))

    return weigh(F.col("text").cast("string"))


def _with_noise(log_weight: Column, seed: int) -> Column:
    """Log weight with Gumbel noise, a function of the seed and the id, so that reruns agree."""
    uniform = (F.shiftrightunsigned(F.xxhash64(F.lit(seed), F.col("doc_id").cast("bigint")), 11) + 0.5) / float(1 << 53)
    return log_weight - F.log(-F.log(uniform))


def _kth_score(scored: DataFrame, k: int) -> float:
    """The ``k``-th highest score, found by counting scores in 65,536 bins and ranking one of them."""
    low, high, n = scored.agg(F.min("score"), F.max("score"), F.count("*")).first()
    if k >= n:
        return -math.inf
    if k <= 0:
        return math.inf
    place = F.floor((F.col("score") - low) / max(high - low, 1e-300) * 65_535)
    above = 0
    for place_, count in sorted(scored.groupBy(place.alias("place")).count().collect(), reverse=True):
        if above + count >= k:
            break
        above += count
    return scored.where(place == place_).orderBy(F.desc("score")).select("score").limit(k - above).agg(F.min("score")).first()[0]


def gumbel_top_k(weighted: DataFrame, k: int, seed: int = 7) -> DataFrame:
    """Add ``score``, the log weight with Gumbel noise, and ``kept`` for the ``k`` highest scores.

    Equal scores at the cut, as of repeated rows, are all kept.
    """
    scored = weighted.withColumn("score", _with_noise(F.col("log_weight"), seed))
    return scored.withColumn("kept", F.col("score") >= _kth_score(scored, k))


def _weigh(docs: DataFrame, labelled: DataFrame) -> tuple[Column, DataFrame, int]:
    """The column that weighs a text, the weight of every document, and how many to keep."""
    part = (F.pmod(F.xxhash64("text"), F.lit(PARTS)) + 1).cast("int").alias("part")
    targets = stored(labelled.where("is_target").select("text", part), "targets")
    log_ratio, *without = fit_log_ratios(docs, targets)
    unseen = reduce(DataFrame.union, (targets.where(F.col("part") == k).select(log_weight(targets, x).alias("log_weight")) for k, x in enumerate(without, 1)))
    cut = unseen.agg(F.percentile_approx("log_weight", TARGET_LOSS, 100_000)).first()[0]
    weight = log_weight(docs, log_ratio)
    weighted = stored(docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), weight.alias("log_weight")), "weights")
    return weight, weighted, weighted.where(F.col("log_weight") >= (-math.inf if cut is None else cut)).count()


def classify_quality(docs: DataFrame, labelled: DataFrame, seed: int = 7) -> DataFrame:
    """``doc_id``, ``log_weight``, ``score`` and ``kept`` of every document.

    ``labelled`` has ``text`` and ``is_target``; all of it is used. As many documents are kept as weigh more than
    the lightest labelled targets, less the TARGET_LOSS share of these. Without targets, all are kept. Null ids
    share their noise; repeated rows share their fate; other columns are ignored; no rows give no rows.
    """
    _, weighted, k = _weigh(docs, labelled)
    return gumbel_top_k(weighted, k, seed)


def drop_low_quality(docs: DataFrame, labelled: DataFrame, seed: int = 7) -> DataFrame:
    """``docs`` without those that ``classify_quality`` rejects, all columns kept.

    Each row is weighed again where it is and compared with the lowest score that is kept, so no text is moved.
    """
    weight, weighted, k = _weigh(docs, labelled)
    lowest = _kth_score(weighted.select(_with_noise(F.col("log_weight"), seed).alias("score")), k)
    return docs.where(_with_noise(weight, seed) >= lowest)

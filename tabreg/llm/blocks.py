"""Cut a corpus into blocks of bounded size that keep the order of ``doc_id``.

Searches for repeated passages compare blocks instead of rows: a task sorts the hashes of its block, keeps
one of each, and sends them to the buckets that own them. However often a passage occurs, a bucket gets it
once a block, so no key can fill a task.
"""

from __future__ import annotations

import math
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Text in a block, and so in one group of a task. Larger blocks mean fewer, fuller cells.
BLOCK_BYTES = 6 << 20


class Blocks(NamedTuple):
    """``rows``: doc_id, text, block. A smaller block holds smaller ids; equal ids share a block."""

    rows: DataFrame
    count: int
    n_bytes: int


def cut_blocks(docs: DataFrame, block_bytes: int = BLOCK_BYTES) -> Blocks:
    """Give each document the block of its id; the bounds are quantiles of the ids, null ids come first."""
    docs = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").cast("string").alias("text"))
    n_bytes = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    count = max(1, math.ceil(n_bytes / block_bytes))
    if count == 1:
        return Blocks(docs.withColumn("block", F.lit(0)), 1, n_bytes)
    cuts = [i / count for i in range(1, count)]
    found = docs.agg(F.percentile_approx("doc_id", cuts, max(10_000, 20 * count))).first()[0]
    bounds = np.array(found or [], np.int64)

    @F.pandas_udf("int")
    def block_of(ids: pd.Series) -> pd.Series:
        known = ids.notna().to_numpy()
        out = np.zeros(len(ids), np.int32)
        out[known] = np.searchsorted(bounds, ids[known].astype("int64").to_numpy(), side="left")
        return pd.Series(out)

    return Blocks(docs.withColumn("block", block_of("doc_id")), count, n_bytes)


@lru_cache(4)
def _bucket_bounds(n_buckets: int) -> np.ndarray:
    return np.array([(i << 64) // n_buckets for i in range(n_buckets)], np.uint64)


def bucket_edges(hashes: np.ndarray, n_buckets: int) -> np.ndarray:
    """Where each of ``n_buckets`` equal ranges of 64-bit values begins in sorted ``hashes``, end last."""
    return np.append(np.searchsorted(hashes, _bucket_bounds(n_buckets)), len(hashes))


def pack_sorted(hashes: np.ndarray) -> bytes:
    """Ascending 64-bit values as gaps, all first bytes, then all second bytes and so on.

    The high bytes of the gaps are nearly all zero, which the shuffle's compression removes.
    """
    gaps = np.diff(hashes, prepend=np.uint64(0))
    return gaps.view(np.uint8).reshape(-1, 8).T.tobytes()


def unpack_sorted(packed: bytes) -> np.ndarray:
    gaps = np.ascontiguousarray(np.frombuffer(packed, np.uint8).reshape(8, -1).T).view(np.uint64)
    return np.cumsum(gaps.ravel(), dtype=np.uint64)

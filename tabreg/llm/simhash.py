"""Near-duplicate documents by SimHash fingerprints, found with multi-index hashing.

Two fingerprints that differ in two bits meet at a third one that differs from each in one bit. So the search
enumerates the Hamming ball of half the distance within each segment of a fingerprint, keeps the other segments
as they are, and looks the results up in one table. A place in the table can hold no more fingerprints than a
ball has, whatever the data, so chaining neighbours there finds all links without pairs of all copies.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tabreg.llm.components import connected_components
from tabreg.llm.shared_folder import stored
from tabreg.llm.textspans import as_bytes, slices, split_words

SEED = 42
SEGMENT_BITS = 16


def _fingerprints(texts: list[bytes], shingle: int) -> np.ndarray:
    words = split_words(texts, lower=True)
    sizes = words.ends - words.starts
    at = np.cumsum(sizes + 1) - (sizes + 1)
    line = np.full(int((sizes + 1).sum()), 32, np.uint8)
    line[np.repeat(at - (np.cumsum(sizes) - sizes), sizes) + np.arange(sizes.sum())] = words.data[np.repeat(words.starts - (np.cumsum(sizes) - sizes), sizes) + np.arange(sizes.sum())]
    n_words = np.diff(words.first)
    n = np.where(n_words > 0, np.maximum(n_words - shingle + 1, 1), 0)
    begin = np.repeat(words.first[:-1] - (np.cumsum(n) - n), n) + np.arange(n.sum())
    end = np.minimum(begin + shingle, np.repeat(words.first[1:], n)) - 1
    text, digest = line.tobytes(), xxhash.xxh64_intdigest
    hashes = np.array([digest(text[i:j], SEED) for i, j in zip(at[begin].tolist(), (at[end] + sizes[end]).tolist())], np.uint64)
    out = np.zeros(len(texts), np.uint64)
    some = np.flatnonzero(n)
    if len(some):
        bits = np.unpackbits(hashes.astype(">u8").view(np.uint8).reshape(-1, 8), axis=1)
        votes = np.add.reduceat(bits, (np.cumsum(n) - n)[some], axis=0, dtype=np.int32)
        out[some] = np.packbits(2 * votes > n[some, None], axis=1).view(">u8").ravel()
    return out


def fingerprints(docs: DataFrame, shingle: int = 3) -> DataFrame:
    """``doc_id`` and the 64-bit ``fingerprint`` (as a signed long) of every whole text.

    A bit is set if it is in over half of the text's word shingles' hashes. Texts of fewer words are one shingle;
    null, empty and blank texts get 0.
    """

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [_fingerprints(part, shingle) for _, part in slices(as_bytes(batch["text"]))]
            yield pa.record_batch([batch["doc_id"], pa.array(np.concatenate([np.zeros(0, np.uint64), *found]).view(np.int64))], names=["doc_id", "fingerprint"])

    docs = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return docs.mapInArrow(compute, "doc_id bigint, fingerprint bigint")


def near_fingerprints(distinct: DataFrame, max_bits: int) -> DataFrame:
    """Links (a, b) that join all of ``fingerprint`` within ``max_bits`` bits, directly or through others."""
    if max_bits not in (0, 2):
        raise ValueError("max_bits must be 0 or 2")
    flips = [0] + [1 << bit for segment in range(0, 64, SEGMENT_BITS) for bit in range(segment, segment + SEGMENT_BITS) if max_bits]
    masks = F.array(*(F.lit(int(np.uint64(x).view(np.int64))) for x in flips))
    table = distinct.select("fingerprint", F.explode(masks).alias("flip")).select("fingerprint", F.col("fingerprint").bitwiseXOR(F.col("flip")).alias("place"))
    before = F.lag("fingerprint").over(Window.partitionBy("place").orderBy("fingerprint"))
    links = table.select(before.alias("a"), F.col("fingerprint").alias("b"))
    return links.where(F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_bits)


def near_duplicates(docs: DataFrame, shingle: int = 3, max_bits: int = 2) -> DataFrame:
    """``doc_id``, ``fingerprint`` and ``component_id``, the smallest id reachable over links of near texts.

    Documents link if their fingerprints differ in at most ``max_bits`` bits (0 or 2); equal texts always do.
    Texts without words share the fingerprint 0 and link like any other. Null ids stay null and are named only
    where a group has no other; repeated rows are repeated. Other columns are ignored; no rows give no rows.
    """
    found = stored(fingerprints(docs, shingle), "fingerprints")
    distinct = found.groupBy("fingerprint").agg(F.min("doc_id").alias("least"))
    near = connected_components(near_fingerprints(distinct.select("fingerprint"), max_bits))
    named = distinct.join(near, distinct["fingerprint"] == near["node"], "left").select("fingerprint", "least", F.coalesce("component", "fingerprint").alias("component"))
    named = stored(named, "groups")
    groups = named.join(named.groupBy("component").agg(F.min("least").alias("component_id")), "component").select("fingerprint", "component_id")
    return found.join(groups, "fingerprint").select("doc_id", "fingerprint", "component_id")


def drop_near_duplicates(docs: DataFrame, shingle: int = 3, max_bits: int = 2) -> DataFrame:
    """``docs`` with the smallest id of each group of near duplicates, all columns kept.

    Rows that repeat the kept id stay as they are, as do rows without an id.
    """
    groups = near_duplicates(docs, shingle, max_bits)
    later = groups.where(F.col("doc_id") != F.col("component_id")).select(F.col("doc_id").alias("__later")).distinct()
    return docs.join(later, docs["doc_id"] == later["__later"], "left_anti")

"""Remove word passages that already stand earlier in the corpus.

Every window of a fixed number of words gets a Rabin-Karp hash; Spark counts the windows by hash, and
those that begin earlier elsewhere merge into maximal removal intervals.

A block of documents keeps the first of each of its windows and sends those hashes, sorted, to the bucket
of their range. The bucket tells each block which of them an earlier block has too. A window that half of
all documents hold thus costs a bucket one entry a block. Windows are equal if 80 bits of two hashes are.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from tabreg.llm.blocks import BLOCK_BYTES, bucket_edges, cut_blocks, pack_sorted, unpack_sorted
from tabreg.llm.textspans import IS_SPACE, WORD_BASE, as_bytes, slices, span_hashes, split_words, word_hashes

CELLS = pa.schema([("bucket", pa.int32()), ("block", pa.int32()), ("hashes", pa.binary()), ("tags", pa.binary())])
REPEATS = pa.schema([("block", pa.int32()), ("bucket", pa.int32()), ("size", pa.int32()), ("bits", pa.binary())])
RESULT = "doc_id bigint, text string, n_words bigint, removed array<struct<begin:bigint,end:bigint>>"
SPANS = pa.list_(pa.struct([("begin", pa.int64()), ("end", pa.int64())]))


def _ordered(block: pa.Table) -> pa.Table:
    return block.take(pc.sort_indices(block, [("doc_id", "ascending"), ("text", "ascending")], null_placement="at_start"))


class _Windows:
    """The windows of a block of documents in order, and the first of each distinct one, by hash."""

    def __init__(self, texts: list[bytes], size: int):
        hashes, tags, starts, n_words = [], [], [], 0
        for _, part in slices(texts):
            words = split_words(part)
            h = word_hashes(words)
            last = np.repeat(words.first[1:], np.diff(words.first))
            at = np.flatnonzero(np.arange(len(h)) + size <= last)
            hashes.append(span_hashes(h, at, at + size, WORD_BASE))
            tags.append((span_hashes(h >> np.uint64(7), at, at + size, WORD_BASE ^ 0x5BD1E994) >> np.uint64(48)).astype(np.uint16))
            starts.append(at + n_words)
            n_words += len(h)
        self.n_words = n_words
        self.starts = np.concatenate([np.zeros(0, np.int64), *starts])
        hashes = np.concatenate([np.zeros(0, np.uint64), *hashes])
        order = np.argsort(hashes)
        hashes = hashes[order]
        runs = np.flatnonzero(np.append(True, hashes[1:] != hashes[:-1])[: len(hashes)])
        self.firsts = np.minimum.reduceat(order, runs) if len(runs) else order
        self.hashes = hashes[runs]
        self.tags = np.concatenate([np.zeros(0, np.uint16), *tags])[self.firsts]


def repeated_windows(docs: DataFrame, size: int = 20, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Documents without the words of any window of ``size`` words that also starts earlier.

    Earlier means in a document with a smaller id, or further up in the same one. Returns ``doc_id``,
    ``text`` (the kept words, joined by one blank), ``n_words`` and ``removed``, the maximal runs of
    removed words as [begin, end). Every window is judged on the input.

    A null text has no words and comes back empty; documents shorter than a window stay whole; rows that
    share an id, null included, are ordered by text. Other columns are ignored; no rows give no rows.
    """
    blocks = cut_blocks(docs, block_bytes)
    n_buckets = blocks.count

    def send(block: pa.Table) -> pa.Table:
        number = block["block"][0].as_py()
        windows = _Windows(as_bytes(_ordered(block)["text"]), size)
        edges = bucket_edges(windows.hashes, n_buckets)
        cells = [(b, number, pack_sorted(windows.hashes[i:j]), windows.tags[i:j].tobytes()) for b, (i, j) in enumerate(zip(edges[:-1], edges[1:])) if i < j]
        return pa.table([pa.array(c, t) for c, t in zip(zip(*cells), CELLS.types)] if cells else [[], [], [], []], schema=CELLS)

    def compare(bucket: pa.Table) -> pa.Table:
        cells = bucket.sort_by("block")
        parts = [unpack_sorted(x) for x in cells["hashes"].to_pylist()]
        hashes = np.concatenate(parts)
        tags = np.concatenate([np.frombuffer(x, np.uint16) for x in cells["tags"].to_pylist()])
        order = np.argsort(hashes, kind="stable")
        same = (hashes[order][1:] == hashes[order][:-1]) & (tags[order][1:] == tags[order][:-1])
        again = np.zeros(len(hashes), bool)
        again[order[1:][same]] = True
        ends = np.cumsum([len(x) for x in parts])
        bits = [np.packbits(again[e - len(x) : e]).tobytes() for x, e in zip(parts, ends)]
        return pa.table([cells["block"], cells["bucket"], pa.array([len(x) for x in parts], pa.int32()), pa.array(bits, pa.binary())], schema=REPEATS)

    def remove(block: pa.Table, repeats: pa.Table) -> pa.Table:
        block = _ordered(block)
        texts = as_bytes(block["text"])
        windows = _Windows(texts, size)
        found = repeats.sort_by("bucket")
        bits = [np.unpackbits(np.frombuffer(x, np.uint8), count=n) for x, n in zip(found["bits"].to_pylist(), found["size"].to_pylist())]
        again = np.concatenate([np.zeros(0, np.uint8), *bits]).astype(bool)
        if len(again) != len(windows.firsts):
            raise RuntimeError("a block's windows changed between two reads; the input isn't stable")
        repeated = np.ones(len(windows.starts), bool)
        repeated[windows.firsts[~again]] = False
        edge = np.zeros(windows.n_words + 1, np.int32)
        np.add.at(edge, windows.starts[repeated], 1)
        np.add.at(edge, windows.starts[repeated] + size, -1)
        return _kept(block["doc_id"], texts, np.cumsum(edge[:-1]) > 0)

    cells = blocks.rows.groupBy("block").applyInArrow(send, "bucket int, block int, hashes binary, tags binary")
    repeats = cells.groupBy("bucket").applyInArrow(compare, "block int, bucket int, size int, bits binary")
    return blocks.rows.groupBy("block").cogroup(repeats.groupBy("block")).applyInArrow(remove, RESULT)


def _kept(ids: pa.ChunkedArray, texts: list[bytes], removed: np.ndarray) -> pa.Table:
    """The result rows, given for each word of ``texts`` whether it goes."""
    kept_texts, n_words, spans, at = [], [], [], 0
    for _, part in slices(texts):
        words = split_words(part)
        gone = removed[at : at + len(words.starts)]
        at += len(gone)
        doc = np.repeat(np.arange(len(part)), np.diff(words.first))
        keep = np.flatnonzero(~gone)
        last = np.append(doc[keep][1:] != doc[keep][:-1], True)[: len(keep)]
        edge = np.zeros(len(words.data) + 2, np.int8)
        edge[words.starts[keep]] += 1
        edge[words.ends[keep] + ~last] -= 1
        out = words.data[np.cumsum(edge[: len(words.data)], dtype=np.int8) > 0]
        out[IS_SPACE[out]] = 32
        sizes = np.bincount(doc[keep], words.ends[keep] - words.starts[keep] + ~last, len(part)).astype(np.int64)
        offsets = np.append(0, np.cumsum(sizes)).astype(np.int32)
        kept_texts.append(pa.StringArray.from_buffers(len(part), pa.py_buffer(offsets), pa.py_buffer(out)))
        n_words.append(np.diff(words.first))
        spans.append(_runs(gone, doc, words.first))
    if not texts:
        return pa.table([pa.array([], t) for t in (pa.int64(), pa.string(), pa.int64(), SPANS)], names=["doc_id", "text", "n_words", "removed"])
    return pa.table([ids, pa.chunked_array(kept_texts), pa.array(np.concatenate(n_words), pa.int64()), pa.chunked_array(spans)], names=["doc_id", "text", "n_words", "removed"])


def _runs(gone: np.ndarray, doc: np.ndarray, first: np.ndarray) -> pa.Array:
    """Maximal runs of removed words of each document, counted from its first word."""
    same = doc[1:] == doc[:-1]
    begin = np.flatnonzero(gone & ~np.append(False, gone[:-1] & same)[: len(gone)])
    end = np.flatnonzero(gone & ~np.append(gone[1:] & same, False)[: len(gone)]) + 1
    rows = pa.StructArray.from_arrays([pa.array(begin - first[doc[begin]]), pa.array(end - first[doc[begin]])], ["begin", "end"])
    offsets = np.searchsorted(doc[begin], np.arange(len(first))).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), rows)

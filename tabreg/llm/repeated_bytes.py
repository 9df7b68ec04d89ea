"""Remove byte passages that an earlier document has too, found on Burrows-Wheeler transforms.

A suffix array of a whole corpus doesn't fit anywhere, so strings that can match are brought together first:

1. Each window of ``length`` bytes is named by its anchor, the smallest hash of the 16-byte strings in it.
   Equal windows have equal anchors. Neighbouring windows with one anchor form a run.
2. Spark finds the anchors that more than one document has. Only their runs go on, one copy a block.
3. The runs of an anchor meet in one part of a bucket. On the transform of that part's text, breadth-first
   backward extension splits the suffixes into intervals with ever longer common prefixes and stops at ``length``.
   The smallest document of an interval keeps the string; in all others it is removed.

An anchor with very many runs, as beside a phrase that a third of all documents hold, would fill its bucket.
Its runs are cut into single windows, which are dealt by their own hash.
"""

from __future__ import annotations

import math
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabreg.llm.blocks import BLOCK_BYTES, bucket_edges, cut_blocks, pack_sorted, unpack_sorted
from tabreg.llm.textspans import BYTE_BASE, SLICE_BYTES, as_bytes, join_texts, mix, slices, span_hashes

ANCHOR = 16
#: Corpus text for each bucket of runs, of which about a third reaches it.
BUCKET_BYTES = 2 << 20
#: Parts of a bucket, by anchor, with a transform each: arrays that fit a processor's cache sort twice as fast.
PARTS = 16
#: Runs of an anchor, over all documents, beyond which they are dealt by window.
HOT_RUNS = 4096
#: Never part of UTF-8 text.
END = 0xFF

ANCHORS = pa.schema([("bucket", pa.int32()), ("block", pa.int32()), ("hashes", pa.binary()), ("many", pa.binary()), ("runs", pa.binary())])
SHARED = pa.schema([("block", pa.int32()), ("hashes", pa.binary()), ("hot", pa.binary())])
RUNS = pa.schema([("bucket", pa.int32()), ("block", pa.int32()), ("text", pa.binary()), ("sizes", pa.binary()), ("docs", pa.binary()), ("parts", pa.binary()), ("hot", pa.binary())])
FOUND = pa.schema([("block", pa.int32()), ("runs", pa.binary()), ("sizes", pa.binary()), ("bits", pa.binary()), ("hot", pa.binary())])
RESULT = "doc_id bigint, text binary, n_bytes bigint, removed array<struct<begin:bigint,end:bigint>>"


def _ddl(schema: pa.Schema) -> str:
    return ", ".join(f"{f.name} {'int' if f.type == pa.int32() else 'binary'}" for f in schema)


class Runs(NamedTuple):
    """Neighbouring windows with one anchor: the first window's place, their number, document and anchor."""

    starts: np.ndarray
    counts: np.ndarray
    docs: np.ndarray
    anchors: np.ndarray


def _sliding_min(h: np.ndarray, width: int) -> np.ndarray:
    done = 1
    while done * 2 <= width:
        h = np.minimum(h[:-done], h[done:])
        done *= 2
    rest = width - done
    return np.minimum(h[:-rest], h[rest:]) if rest else h


def anchored_runs(data: np.ndarray, offsets: np.ndarray, length: int) -> Runs:
    """Runs of all windows of ``length`` bytes that lie within one text of ``data``."""
    n = len(data) - length
    if n <= 0:
        return Runs(*(np.zeros(0, np.int64),) * 3, np.zeros(0, np.uint64))
    h, width, base = data.astype(np.uint64) + np.uint64(1), 1, BYTE_BASE
    while width < ANCHOR:
        h = h[:-width] * np.uint64(base) + h[width:]
        width, base = 2 * width, base * base % (1 << 64)
    h ^= h >> np.uint64(32)
    h *= np.uint64(0xD6E8FEB86659FD93)
    h ^= h >> np.uint64(32)
    least = _sliding_min(h, length - ANCHOR + 1)[:n]
    inside = np.zeros(n + 1, np.int8)
    begin, end = np.minimum(offsets[:-1], n), np.minimum(np.maximum(offsets[1:] - length, offsets[:-1]), n)
    np.add.at(inside, begin, 1)
    np.add.at(inside, end, -1)
    inside = np.cumsum(inside[:-1], dtype=np.int8) > 0
    new = inside.copy()
    new[1:] &= (least[1:] != least[:-1]) | ~inside[:-1]
    new[begin[(begin < end)]] = True
    starts = np.flatnonzero(new)
    counts = np.diff(np.append(np.cumsum(inside)[starts] - 1, inside.sum()))
    return Runs(starts, counts, np.searchsorted(offsets, starts, side="right") - 1, mix(least[starts]))  # minima crowd the low values


def _sorted_places(key: np.ndarray, places: np.ndarray, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """``places`` by key, and whether each key differs from the one before.

    Key and place share one number where both fit, since numbers sort far faster than places by number.
    """
    if int(key.max(initial=0)).bit_length() + bits <= 64:
        both = np.sort((key.astype(np.uint64) << np.uint64(bits)) | places.astype(np.uint64))
        key, places = both >> np.uint64(bits), (both & np.uint64((1 << bits) - 1)).astype(np.int64)
    else:
        order = np.argsort(key)
        key, places = key[order], places[order]
    return places, np.append(True, key[1:] != key[:-1])[: len(key)]


def common_prefixes(data: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Suffixes of ``data`` in order, and whether each differs from the one before in its first ``length`` bytes.

    The transform's last-to-first steps turn the intervals of strings w into those of cw, for all bytes c at
    once; a border found at step k is a common prefix of k - 1 bytes. Borders are never looked at again.
    ``data`` ends with END; only strings without END are told apart exactly.
    """
    n = len(data)
    bits = max(n.bit_length(), 1)
    padded = np.append(data, np.zeros(5, np.uint8)).astype(np.uint64)
    key, width = padded[:n], 1
    while width < 5 and 8 * (width + 1) + bits <= 64:
        key, width = (key << np.uint64(8)) | padded[width : width + n], width + 1
    order, new = _sorted_places(key, np.arange(n), bits)
    border, rank = new, np.zeros(n + length, np.int64)
    while width < length:
        rank[order] = np.cumsum(border)
        tied = np.flatnonzero(~(border & np.append(border[1:], True)))
        places = order[tied]
        order[tied], border[tied] = _sorted_places((rank[places] << bits) | rank[places + width], places, bits)
        width *= 2
    before = data[order - 1]
    step = np.argsort(before, kind="stable")
    first = before[step]
    border = np.append(True, first[1:] != first[:-1])
    to = np.empty(n, np.int64)
    to[step] = np.arange(n)
    apart = np.append(True, step[1:] != step[:-1] + 1)  # suffixes that aren't neighbours without their first byte
    open_ = np.flatnonzero(apart & ~border)
    here, above, found = step[open_], step[open_ - 1], np.flatnonzero(border)
    for _ in range(length - 1):
        if len(open_) * 16 > n:
            interval = np.cumsum(border, dtype=np.int32)
            split = interval[here] != interval[above]
        else:  # only the newest borders can lie between two that are still together
            newest = np.sort(found)
            split = np.searchsorted(newest, here, "right") > np.searchsorted(newest, above, "right")
        found = to[found]
        found = np.append(found[~(apart[found] | border[found])], open_[split])
        border[found] = True
        open_, here, above = open_[~split], here[~split], above[~split]
    return order, border


def _gather(data: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The bytes of all spans, one after the other."""
    at = np.repeat(starts - np.append(0, np.cumsum(sizes)[:-1]), sizes) + np.arange(sizes.sum())
    return data[at]


def _member(sorted_values: np.ndarray, x: np.ndarray) -> np.ndarray:
    if not len(sorted_values):
        return np.zeros(len(x), bool)
    return sorted_values[np.minimum(np.searchsorted(sorted_values, x), len(sorted_values) - 1)] == x


def _hashes(packed: pa.ChunkedArray) -> np.ndarray:
    return np.sort(np.concatenate([np.zeros(0, np.uint64), *(np.frombuffer(x, np.uint64) for x in packed.to_pylist() if x)]))


def _by_window(runs: Runs, data: np.ndarray, hot: np.ndarray, length: int) -> Runs:
    """The same windows, with runs of hot anchors cut into single windows that stand for themselves."""
    cut = _member(hot, runs.anchors)
    if not cut.any():
        return runs
    n = runs.counts[cut]
    starts = np.repeat(runs.starts[cut] - np.append(0, np.cumsum(n)[:-1]), n) + np.arange(n.sum())
    one = Runs(starts, np.ones(len(starts), np.int64), np.repeat(runs.docs[cut], n), mix(span_hashes(data, starts, starts + length, BYTE_BASE)))
    return Runs(*(np.concatenate([a[~cut], b]) for a, b in zip(runs, one)))


def remove_repeated_bytes(docs: DataFrame, length: int = 50, block_bytes: int = BLOCK_BYTES, hot_runs: int = HOT_RUNS) -> DataFrame:
    """Documents without the bytes of any ``length``-byte string that a document with a smaller id holds too.

    Returns ``doc_id``, ``text`` (the remaining UTF-8 bytes, which may begin or end inside a character),
    ``n_bytes`` and ``removed``, the maximal removed runs as [begin, end). Strings are judged on the input and
    never cross documents; ``length`` is 16 or more.

    A null text counts as empty; shorter texts stay whole. Rows that share an id, null included, count as one
    document: what they share with each other stays. Other columns are ignored; no rows give no rows.
    """
    if length < ANCHOR:
        raise ValueError(f"length must be {ANCHOR} or more")
    blocks = cut_blocks(docs, block_bytes)
    n_buckets = max(1, math.ceil(blocks.n_bytes / min(BUCKET_BYTES, block_bytes)))

    def ids_of(block: pa.Table) -> np.ndarray:
        """Ids as numbers; null is the smallest."""
        return pc.fill_null(block["doc_id"], np.iinfo(np.int64).min).to_numpy()

    def send_anchors(block: pa.Table) -> pa.Table:
        ids, anchors, owners = ids_of(block), [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
        for begin, part in slices(as_bytes(block["text"]), 1 << 18):
            runs = anchored_runs(*join_texts(part), length)
            anchors.append(runs.anchors)
            owners.append(ids[runs.docs + begin])
        hashes, owners = np.concatenate(anchors), np.concatenate(owners)
        order = np.argsort(hashes)
        hashes, owners = hashes[order], owners[order]
        at = np.flatnonzero(np.append(True, hashes[1:] != hashes[:-1])[: len(hashes)])
        if not len(at):
            return ANCHORS.empty_table()
        many = np.minimum.reduceat(owners, at) != np.maximum.reduceat(owners, at)
        runs = np.log2(np.diff(np.append(at, len(hashes)))).astype(np.uint8)
        hashes, edges, number = hashes[at], bucket_edges(hashes[at], n_buckets), block["block"][0].as_py()
        rows = [(b, number, pack_sorted(hashes[i:j]), np.packbits(many[i:j]).tobytes(), runs[i:j].tobytes()) for b, (i, j) in enumerate(zip(edges[:-1], edges[1:])) if i < j]
        return pa.Table.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), ANCHORS.types)], schema=ANCHORS)

    def share_anchors(bucket: pa.Table) -> pa.Table:
        parts = [unpack_sorted(x) for x in bucket["hashes"].to_pylist()]
        hashes = np.concatenate(parts)
        many = np.concatenate([np.unpackbits(np.frombuffer(x, np.uint8), count=len(p)) for x, p in zip(bucket["many"].to_pylist(), parts)])
        runs = np.concatenate([np.frombuffer(x, np.uint8) for x in bucket["runs"].to_pylist()])
        order = np.argsort(hashes)
        at = np.flatnonzero(np.append(True, hashes[order][1:] != hashes[order][:-1]))
        shared = np.diff(np.append(at, len(hashes))) + np.add.reduceat(many[order].astype(np.int64), at) > 1
        hot = np.add.reduceat(np.exp2(runs[order]), at) > hot_runs
        values = hashes[order][at]
        shared, hot = values[shared], values[shared & hot]
        found = [(p[_member(shared, p)], p[_member(hot, p)]) for p in parts]
        return pa.table([bucket["block"], *(pa.array([x[k].tobytes() for x in found], pa.binary()) for k in (0, 1))], schema=SHARED)

    def send_runs(block: pa.Table, told: pa.Table) -> pa.Table:
        if not block.num_rows:
            return RUNS.empty_table()
        ids, shared, hot = ids_of(block), _hashes(told["hashes"]), _hashes(told["hot"])
        keys, names, sizes, owners, texts = [], [], [], [], []
        for begin, part in slices(as_bytes(block["text"]), 1 << 18):
            data, offsets = join_texts(part)
            runs = anchored_runs(data, offsets, length)
            runs = _by_window(Runs(*(x[_member(shared, runs.anchors)] for x in runs)), data, hot, length)
            n = runs.counts + length - 1
            keys.append(runs.anchors)
            names.append(span_hashes(data, runs.starts, runs.starts + n, BYTE_BASE))
            sizes.append(n)
            owners.append(ids[runs.docs + begin])
            texts.append(_gather(data, runs.starts, n))
        keys, names, sizes, owners, text = (np.concatenate(x) for x in (keys, names, sizes, owners, texts))
        order = np.lexsort((owners, names))
        once = order[np.append(True, names[order][1:] != names[order][:-1])[: len(order)]]
        once = once[np.argsort(keys[once])]
        starts, number = np.cumsum(sizes) - sizes, block["block"][0].as_py()
        edges = bucket_edges(keys[once], n_buckets * PARTS)
        parts, edges = np.diff(edges).reshape(-1, PARTS).astype(np.int32), edges[::PARTS]
        rows = [(b, number, _gather(text, starts[k], sizes[k]).tobytes(), sizes[k].astype(np.int32).tobytes(), owners[k].tobytes(), parts[b].tobytes(), None) for b, k in ((b, once[i:j]) for b, (i, j) in enumerate(zip(edges[:-1], edges[1:]))) if len(k)]
        if len(hot):
            rows.append((number % n_buckets, number, None, None, None, None, hot.tobytes()))
        return pa.Table.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), RUNS.types)], schema=RUNS) if rows else RUNS.empty_table()

    def compare(bucket: pa.Table) -> pa.Table:
        passed = bucket.filter(pc.is_valid(bucket["hot"]))
        sent = bucket.filter(pc.is_null(bucket["hot"]))
        out = [(b, None, None, None, hot) for b, hot in zip(passed["block"].to_pylist(), passed["hot"].to_pylist())]
        if sent.num_rows:
            out += _first_owners(sent, length)
        return pa.Table.from_arrays([pa.array(c, t) for c, t in zip(zip(*out), FOUND.types)], schema=FOUND) if out else FOUND.empty_table()

    def remove(block: pa.Table, found: pa.Table) -> pa.Table:
        ids, texts, hot = ids_of(block), as_bytes(block["text"]), _hashes(found["hot"])
        found = found.filter(pc.is_null(found["hot"]))
        join = lambda name, kind: np.concatenate([np.zeros(0, kind), *(np.frombuffer(x, kind) for x in found[name].to_pylist())])
        names, counts, bits = join("runs", np.uint64), join("sizes", np.int32).astype(np.int64), join("bits", np.uint8)
        order = np.argsort(names)
        names, counts, begins = names[order], counts[order], (np.cumsum(counts) - counts)[order]
        parts = []
        for begin, part in slices(texts, 1 << 18):
            data, offsets = join_texts(part)
            runs = _by_window(anchored_runs(data, offsets, length), data, hot, length)
            parts.append((begin, offsets, runs, span_hashes(data, runs.starts, runs.starts + runs.counts + length - 1, BYTE_BASE)))
        own = np.concatenate([np.zeros(0, np.uint64), *(x[3] for x in parts)])
        owner = np.concatenate([np.zeros(0, np.int64), *(ids[x[2].docs + x[0]] for x in parts)])
        order = np.argsort(own)
        at = np.flatnonzero(np.append(True, own[order][1:] != own[order][:-1])[: len(own)])
        least = np.repeat(np.minimum.reduceat(owner[order], at), np.diff(np.append(at, len(own)))) if len(at) else owner
        later = np.zeros(len(own), bool)
        later[order] = owner[order] > least
        kept, spans, done = [], [], 0
        for begin, offsets, runs, h in parts:
            edge = np.zeros(offsets[-1] + 1, np.int32)
            whole = later[done : done + len(h)]
            done += len(h)
            hit = np.flatnonzero(~whole & _member(names, h))
            place = np.searchsorted(names, h[hit])
            n = counts[place]
            marked = _gather(bits, begins[place], n).astype(bool)
            starts = (np.repeat(runs.starts[hit] - (np.cumsum(n) - n), n) + np.arange(n.sum()))[marked]
            for i, j in ((runs.starts[whole], runs.starts[whole] + runs.counts[whole] + length - 1), (starts, starts + length)):
                np.add.at(edge, i, 1)
                np.add.at(edge, j, -1)
            gone = np.append(np.cumsum(edge[:-1]) > 0, False)
            change = np.flatnonzero(np.diff(gone, prepend=False))
            first, last = change[::2], change[1::2]
            doc = np.searchsorted(offsets, first, side="right") - 1
            spans.append((first - offsets[doc], last - offsets[doc], doc + begin))
            kept += [x if not (y := gone[i : i + len(x)]).any() else np.frombuffer(x, np.uint8)[~y].tobytes() for x, i in zip(texts[begin:], offsets[:-1])]
        first, last, doc = (np.concatenate([np.zeros(0, np.int64), *x]) for x in zip(*spans))
        rows = pa.StructArray.from_arrays([pa.array(first), pa.array(last)], ["begin", "end"])
        removed = pa.ListArray.from_arrays(pa.array(np.searchsorted(doc, np.arange(len(texts) + 1)).astype(np.int32)), rows)
        return pa.table([block["doc_id"], pa.array(kept, pa.binary()), pa.array([len(x) for x in texts], pa.int64()), removed], names=["doc_id", "text", "n_bytes", "removed"])

    rows = blocks.rows.groupBy("block")
    shared = rows.applyInArrow(send_anchors, _ddl(ANCHORS)).groupBy("bucket").applyInArrow(share_anchors, _ddl(SHARED))
    runs = rows.cogroup(shared.groupBy("block")).applyInArrow(send_runs, _ddl(RUNS))
    found = runs.groupBy("bucket").applyInArrow(compare, _ddl(FOUND))
    return rows.cogroup(found.groupBy("block")).applyInArrow(remove, RESULT)


def _least_owners(text: np.ndarray, starts: np.ndarray, sizes: np.ndarray, owners: np.ndarray, length: int) -> np.ndarray:
    """For each window of the runs, one run after the other: the smallest owner of a run that holds the same string."""
    at = np.cumsum(sizes + 1) - (sizes + 1)
    data = np.full(int((sizes + 1).sum()), END, np.uint8)
    data[np.repeat(at - (np.cumsum(sizes) - sizes), sizes) + np.arange(sizes.sum())] = _gather(text, starts, sizes)
    order, border = common_prefixes(data, length)
    counts = sizes - length + 1
    first = np.full(len(data), np.iinfo(np.int64).max)
    windows = np.repeat(at - (np.cumsum(counts) - counts), counts) + np.arange(counts.sum())
    first[windows] = np.repeat(owners, counts)
    intervals = np.flatnonzero(border)
    first[order] = np.repeat(np.minimum.reduceat(first[order], intervals), np.diff(np.append(intervals, len(data))))
    return first[windows]


def _first_owners(sent: pa.Table, length: int) -> list[tuple]:
    """For each sent run with a window that a smaller document has too: its hash, and a flag for each window."""
    text = np.frombuffer(b"".join(sent["text"].to_pylist()), np.uint8)
    cells = [np.frombuffer(x, np.int32) for x in sent["sizes"].to_pylist()]
    sizes = np.concatenate(cells).astype(np.int64)
    owners = np.concatenate([np.frombuffer(x, np.int64) for x in sent["docs"].to_pylist()])
    starts = np.cumsum(sizes) - sizes
    pieces = np.searchsorted(starts, np.arange(0, len(text) + SLICE_BYTES, SLICE_BYTES))
    names = np.concatenate([span_hashes(text[starts[i] : starts[j - 1] + sizes[j - 1]], starts[i:j] - starts[i], starts[i:j] + sizes[i:j] - starts[i], BYTE_BASE) for i, j in zip(pieces[:-1], pieces[1:]) if i < j])
    part = np.repeat(np.tile(np.arange(PARTS), len(cells)), np.concatenate([np.frombuffer(x, np.int32) for x in sent["parts"].to_pylist()]))
    order = np.lexsort((owners, names, part))
    new = np.append(True, names[order][1:] != names[order][:-1])
    once = order[new]
    same_as = np.empty(len(names), np.int64)
    same_as[order] = np.cumsum(new) - 1
    edges = np.searchsorted(part[once], np.arange(PARTS + 1))
    first = np.concatenate([_least_owners(text, starts[k], sizes[k], owners[k], length) for k in (once[i:j] for i, j in zip(edges[:-1], edges[1:])) if len(k)])
    counts = sizes[once] - length + 1
    at = np.cumsum(counts) - counts

    out, begin = [], 0
    for block, cell in zip(sent["block"].to_pylist(), cells):
        own = np.arange(begin, begin + len(cell))
        begin += len(cell)
        m = counts[same_as[own]]
        flags = first[np.repeat(at[same_as[own]] - (np.cumsum(m) - m), m) + np.arange(m.sum())] < np.repeat(owners[own], m)
        hit = np.add.reduceat(flags, np.cumsum(m) - m, dtype=np.int64) > 0
        if hit.any():
            out.append((block, names[own[hit]].tobytes(), m[hit].astype(np.int32).tobytes(), flags[np.repeat(hit, m)].astype(np.uint8).tobytes(), None))
    return out

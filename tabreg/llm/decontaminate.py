"""Find benchmark passages in documents, also where they were reworded.

Latent semantic retrieval proposes places: a randomised singular value decomposition of the benchmark's TF-IDF
passages gives a small space in which sliding windows of each document are compared with every item by cosine.
A place counts as a leak if its longest common subsequence with the item covers most of the item's words, and
half of its last quarter, where the answer stands.

Items are handled in blocks of bounded size, each against all documents.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabreg.llm.shared_folder import stored
from tabreg.llm.textspans import IS_SPACE, as_bytes, slices, split_words, word_hashes

#: On average; a block's latent space has at least as many dimensions as the block has items, so none loses length in it.
ITEMS_PER_BLOCK = 200
DIMENSIONS = 256
LEAST_COSINE = 0.4
LEAST_OVERLAP = 0.7
LEAST_ANSWER = 0.5
#: Window lengths in words, carried on by the same factor for longer items; an item is looked for with the first that holds it.
WINDOWS = (8, 12, 17, 24, 34, 48, 68, 96, 136, 192, 272, 384)
#: Words of the windows that are compared at once.
WINDOW_WORDS = 512 * WINDOWS[-1]
#: ASCII marks separate words too, so that new punctuation doesn't hide a passage.
MARKS = IS_SPACE.copy()
MARKS[[i for i in range(128) if not chr(i).isalnum()]] = True

LEAKS = "doc_id bigint, item_id bigint, cosine double, overlap double, first_word bigint, n_words bigint"


class Index(NamedTuple):
    """Terms of a block of items, their weights and latent vectors, and the items' words and latent vectors."""

    terms: np.ndarray
    idf: np.ndarray
    unseen: float
    latent: np.ndarray
    ids: list
    words: list[np.ndarray]
    items: np.ndarray


def _term_weights(docs: DataFrame, terms: np.ndarray) -> tuple[np.ndarray, float]:
    """Inverse document frequencies of ``terms``, and that of a word never seen, from all documents."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found, n = np.zeros(len(terms) + 1, np.int64), 0
        for batch in batches:
            for _, part in slices(as_bytes(batch["text"])):
                words = split_words(part, True, MARKS)
                at, known = _lookup(terms, word_hashes(words))
                doc = np.repeat(np.arange(len(part)), np.diff(words.first))
                pairs = np.unique(doc[known] * np.int64(len(terms)) + at[known])
                found[:-1] += np.bincount(pairs % len(terms), minlength=len(terms))
                n += len(part)
        found[-1] = n
        seen = np.flatnonzero(found)
        yield pa.record_batch([pa.array(seen), pa.array(found[seen])], names=["term", "n"])

    counts = np.zeros(len(terms) + 1, np.int64)
    for term, n in docs.select("text").mapInArrow(count, "term bigint, n bigint").groupBy("term").agg(F.sum("n")).collect():  # a row for each term
        counts[term] = n
    return np.log((counts[-1] + 1) / (counts[:-1] + 0.5)).clip(0.01), math.log(2 * (counts[-1] + 1))


def _lookup(terms: np.ndarray, h: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    at = np.minimum(np.searchsorted(terms, h), len(terms) - 1)
    return at, terms[at] == h


def _latent_basis(items: DataFrame, n_items: int, terms: np.ndarray, idf: np.ndarray) -> np.ndarray:
    """Orthonormal directions that hold the items' TF-IDF rows: A'(A W) for random W, summed by Spark.

    Rows count by direction, not length, so that long items don't crowd out short ones.
    """
    n = min(max(DIMENSIONS, n_items + n_items // 4), len(terms))

    def multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        random, total = np.random.default_rng(3).standard_normal((len(terms), n), np.float32), np.zeros((len(terms), n), np.float32)
        for batch in batches:
            words = split_words(as_bytes(batch["text"]), True, MARKS)
            at, _ = _lookup(terms, word_hashes(words))
            for i, j in zip(words.first[:-1], words.first[1:]):
                row = at[i:j]
                np.add.at(total, row, idf[row, None] * (idf[row] @ random[row]) / max((idf[row] ** 2 * np.bincount(row)[row]).sum(), 1e-30))
        yield pa.record_batch([pa.array([total.tobytes()], pa.binary())], names=["product"])

    parts = items.select("text").coalesce(4).mapInArrow(multiply, "product binary").toLocalIterator()
    product = sum((np.frombuffer(r[0], np.float32).reshape(len(terms), n) for r in parts), np.zeros((len(terms), n), np.float32))
    left, values, _ = np.linalg.svd(product, full_matrices=False)
    return np.ascontiguousarray(left[:, values > 1e-5 * max(values[0], 1e-30)], np.float32)


def _build_index(docs: DataFrame, items: DataFrame) -> Index | None:
    rows = items.orderBy("item_id", "text").collect()  # about ITEMS_PER_BLOCK
    words = split_words([(r["text"] or "").encode() for r in rows], True, MARKS)
    h = word_hashes(words)
    if not len(h):
        return None
    terms = np.unique(h)
    idf, unseen = _term_weights(docs, terms)
    latent = _latent_basis(items, len({r["text"] for r in rows}), terms, idf) * idf[:, None].astype(np.float32)
    at = np.searchsorted(terms, h)
    full = [k for k, n in enumerate(np.diff(words.first)) if n]
    vectors = np.array([latent[at[words.first[k] : words.first[k + 1]]].sum(0) / np.linalg.norm(idf[at[words.first[k] : words.first[k + 1]]]) for k in full], np.float32)
    return Index(terms, idf, unseen, latent, [rows[k]["item_id"] for k in full], [h[words.first[k] : words.first[k + 1]] for k in full], vectors)


def common_subsequence(item: np.ndarray, place: np.ndarray) -> int:
    """Length of the longest common subsequence, a bit of one number for each word of ``item``."""
    masks: dict[int, int] = {}
    for k, w in enumerate(item.tolist()):
        masks[w] = masks.get(w, 0) | 1 << k
    row = all_ = (1 << len(item)) - 1
    for w in place.tolist():
        if m := masks.get(w):
            u = row & m
            row = (row + u) | (row - u)
    return len(item) - (row & all_).bit_count()


def _window_lengths(longest: int) -> np.ndarray:
    sizes = [*WINDOWS]
    while sizes[-1] < longest:
        sizes.append(int(sizes[-1] * math.sqrt(2)))
    return np.array(sizes)


def _search(texts: list[bytes], index: Index) -> Iterator[tuple[int, int, float, float, int, int]]:
    """Text, item, cosine, overlap and place of each leak; the best place of an item in a text."""
    words = split_words(texts, True, MARKS)
    h = word_hashes(words)
    if not len(h):
        return
    at, known = _lookup(index.terms, h)
    weight = np.where(known, index.idf[at], index.unseen) ** 2
    total, inside = np.append(0, np.cumsum(weight)), np.append(0, np.cumsum(weight * known))
    doc = np.repeat(np.arange(len(texts)), np.diff(words.first))
    place, last = np.arange(len(h)) - words.first[doc], words.first[doc + 1]
    lengths = np.array([len(x) for x in index.words])
    sizes = _window_lengths(int(lengths.max()))
    of_size, best = sizes[np.searchsorted(sizes, lengths)], {}
    for size in np.unique(of_size):
        step, items = max(1, size // 4), np.flatnonzero(of_size == size)
        begin = np.flatnonzero((place % step == 0) & ((place == 0) | (np.arange(len(h)) + size < last + step)))
        end = np.minimum(begin + size, last[begin])
        near = inside[end] - inside[begin] >= LEAST_COSINE**2 * (total[end] - total[begin])  # else no cosine can be as high
        begin, end = begin[near], end[near]
        at_once = min(512, max(1, WINDOW_WORDS // int(size)))
        for i in range(0, len(begin), at_once):
            b, e = begin[i : i + at_once], end[i : i + at_once]
            k = np.repeat(b - (np.cumsum(e - b) - (e - b)), e - b) + np.arange((e - b).sum())
            vectors = np.add.reduceat(index.latent[at[k]] * known[k, None], np.cumsum(e - b) - (e - b), axis=0)
            cosine = vectors @ index.items[items].T / np.sqrt(total[e] - total[b])[:, None]
            for w, j in zip(*np.nonzero(cosine >= LEAST_COSINE)):
                item, d = int(items[j]), int(doc[b[w]])
                n = int(lengths[item])
                first, stop = max(int(b[w]) - step, int(words.first[d])), min(int(e[w]) + step, int(words.first[d + 1]))
                region, wanted = h[first:stop], index.words[item]
                overlap = common_subsequence(wanted, region) / n
                if overlap >= LEAST_OVERLAP and overlap > best.get((d, item), (0, 0))[1]:
                    answer = wanted[-max(1, n // 4) :]
                    if common_subsequence(answer, region) >= LEAST_ANSWER * len(answer):
                        best[d, item] = (float(cosine[w, j]), overlap, first - int(words.first[d]), stop - first)
    for (d, item), found in best.items():
        yield d, item, *found


def find_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """A row for each document and benchmark item found in it, with the cosine, the overlap and the place in words.

    Every whole text is searched. Null and empty texts and items match nothing; repeated rows are each reported;
    items of fewer than 8 words need the same share of their words; other columns are ignored. An empty table on
    either side gives no rows.
    """
    rows = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").cast("string").alias("text"))
    benchmark = benchmark.select(F.col("item_id").cast("bigint").alias("item_id"), F.col("text").cast("string").alias("text")).where("text is not null")
    blocks = max(1, math.ceil(benchmark.count() / ITEMS_PER_BLOCK))
    found = docs.sparkSession.createDataFrame([], LEAKS)
    for block in range(blocks):
        index = _build_index(rows, benchmark.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block))
        if index:
            found = found.union(_search_all(rows, index))
    return found


def _search_all(rows: DataFrame, index: Index) -> DataFrame:
    shared = rows.sparkSession.sparkContext.broadcast(index)  # bounded by the items of a block

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, out = batch["doc_id"].to_pylist(), []
            for begin, part in slices(as_bytes(batch["text"]), 1 << 19):
                out += [(ids[begin + d], shared.value.ids[item], *rest) for d, item, *rest in _search(part, shared.value)]
            if out:
                yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*out), (pa.int64(), pa.int64(), pa.float64(), pa.float64(), pa.int64(), pa.int64()))], names=["doc_id", "item_id", "cosine", "overlap", "first_word", "n_words"])

    return rows.mapInArrow(search, LEAKS)


def drop_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` without the documents that hold a benchmark passage, all columns kept."""
    leaked = stored(find_leaks(docs, benchmark).select(F.col("doc_id").alias("__leaked")).distinct(), "leaks")
    return docs.join(leaked, docs["doc_id"] == leaked["__leaked"], "left_anti")

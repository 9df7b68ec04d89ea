"""Score texts with a probabilistic suffix tree over words.

The tree's states are contexts: the last one or more words before a token. A context keeps a probability of its own
only for next words that follow it much more often than they follow its suffix: their share of the divergence between
the two distributions must outweigh the cost of naming a word. A context without such words is no state. All other
words get the suffix's probability, scaled so that every distribution sums to one. The empty context, the root, knows
all words by add-one counts; words never seen share one more count.

The tree grows with the corpus and is never gathered in one place. Blocks of texts send the sorted hashes of their
phrases to buckets, which return how often each occurs in all training text. Each phrase then has one block that tests
it and adds its probability to the sums of its context; buckets add those up, and blocks score their texts with them.
A word or phrase that stands in every text costs a bucket one entry a block.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabreg.llm.blocks import bucket_edges
from tabreg.llm.textspans import as_bytes, mix, slices, split_words, word_hashes

#: Tokens in a block. Cells between blocks and buckets get small with very many blocks; larger blocks make up for it.
BLOCK_TOKENS = 1 << 21
#: Taken off each count of a context's own next words, as seen pairs are rarer in new text.
DISCOUNT = 0.5
START, END = np.uint64(0x5354415254), np.uint64(0x454E44)
#: Bits of a hash beyond those that number all tokens. A word meets another's hash about once in a billion times, a
#: longer phrase once in 16,000 times, which hardly moves a score.
WORD_BITS, PHRASE_BITS = 30, 14
PACKER = pa.Codec("zstd", 1)
CELLS = "bucket int, block int, size int, hashes binary, numbers binary"
SUMS = "bucket int, block int, size int, filled binary, numbers binary"
REPLIES = "block int, bucket int, step int, size int, filled binary, numbers binary"
RESULT = "doc_id bigint, n_tokens bigint, n_known bigint, base_score double, score double"


class Totals(NamedTuple):
    """Tokens and distinct tokens of the training texts, and tokens of all texts."""

    training: int
    distinct: int
    all: int


def _tokens(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """A start mark, the lower-cased words and an end token of each text, as hashes; and where each text begins."""
    parts, counts = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
    for _, part in slices(texts):
        words = split_words(part, lower=True)
        n = np.diff(words.first)
        tokens = np.full(len(words.starts) + 2 * len(part), END)
        begin = words.first[:-1] + 2 * np.arange(len(part))
        inside = np.ones(len(tokens), bool)
        inside[begin] = inside[begin + n + 1] = False
        tokens[begin] = START
        tokens[inside] = word_hashes(words)
        parts.append(tokens)
        counts.append(n + 2)
    return np.concatenate(parts), np.append(0, np.cumsum(np.concatenate(counts)))


def count_vocabulary(docs: DataFrame) -> Totals:
    """Count the tokens of ``docs`` (text, learn)."""

    def words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            learn = batch["learn"].to_numpy(zero_copy_only=False)
            for begin, part in slices(as_bytes(batch["text"]), 48 << 20):
                tokens, first = _tokens(part)
                taken = np.repeat(learn[begin : begin + len(part)], np.diff(first)) & (tokens != START)
                found = np.unique(tokens[taken])
                yield pa.record_batch([pa.array(np.append(found, 0).view(np.int64), mask=np.arange(len(found) + 1) == len(found)), pa.array([0] * len(found) + [taken.sum()], pa.int64()), pa.array([0] * len(found) + [len(tokens) - len(part)], pa.int64())], names=["word", "n", "all"])

    found = docs.select("text", "learn").mapInArrow(words, "word bigint, n bigint, all bigint")
    return Totals(*(x or 0 for x in found.agg(F.sum("n"), F.count_distinct("word"), F.sum("all")).first()))


def _pack(values: np.ndarray) -> bytes:
    """Compress numbers by their first bytes, then their second ones and so on."""
    return PACKER.compress(values.view(np.uint8).reshape(-1, values.itemsize).T.tobytes(), asbytes=True)


def _unpack(packed: bytes, size: int, dtype: type) -> np.ndarray:
    width = np.dtype(dtype).itemsize
    planes = PACKER.decompress(packed, size * width, asbytes=True)
    return np.ascontiguousarray(np.frombuffer(planes, np.uint8).reshape(width, -1).T).view(dtype).ravel()


def _number(hashes: np.ndarray, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """The first ``bits`` bits of distinct hashes, sorted, and each one's place among them."""
    hashes = hashes & np.uint64((1 << 64) - (1 << 64 - bits))
    order = np.argsort(hashes)
    hashes = hashes[order]
    new = np.append(True, hashes[1:] != hashes[:-1])[: len(hashes)]
    number = np.empty(len(order), np.int32)
    number[order] = np.cumsum(new, dtype=np.int32) - 1
    return hashes[new], number


class _Phrases:
    """The phrases of up to ``depth + 1`` tokens in a block of texts, longer ones first, then single tokens.

    ``at[k][i]`` is the number of the phrase of k + 1 tokens that ends in token i. Phrases that would begin before their
    text have number 0 and are not in ``whole[k]``. ``edges`` are the numbers at which the buckets of hashes begin.
    """

    def __init__(self, texts: list[bytes], depth: int, n_buckets: int, token_bits: int):
        tokens, self.first = _tokens(texts)
        place = np.arange(len(tokens)) - np.repeat(self.first[:-1], np.diff(self.first))
        self.whole = [place >= k for k in range(depth + 1)]
        grams = [tokens]
        for _ in range(depth):
            grams.append(mix(np.append(np.uint64(0), grams[-1][:-1]) * np.uint64(0x9E3779B97F4A7C15) + tokens))
        longer = np.concatenate([g[w] for g, w in zip(grams[1:], self.whole[1:])])
        del grams
        longer, number = _number(longer, min(64, max(token_bits + PHRASE_BITS, 40)))
        words, word_number = _number(tokens, min(64, token_bits + WORD_BITS))
        self.hashes = np.concatenate([longer, words])
        self.edges = np.append(bucket_edges(longer, n_buckets)[:-1], len(longer) + bucket_edges(words, -(-n_buckets // 8)))
        self.at, begin = [word_number + np.int32(len(longer))], 0
        for whole in self.whole[1:]:
            at = np.zeros(len(tokens), np.int32)
            end = begin + int(whole.sum())
            at[whole] = number[begin:end]
            self.at.append(at)
            begin = end

    def counts(self, learn: np.ndarray) -> np.ndarray:
        """How often each phrase stands in texts to learn from."""
        taken = np.repeat(learn, np.diff(self.first))
        return sum(np.bincount(at[whole & taken], minlength=len(self.hashes)) for at, whole in zip(self.at, self.whole))

    def context(self, k: int) -> np.ndarray:
        """Number of the phrase of ``k`` tokens before each token."""
        return np.append(0, self.at[k - 1][:-1])


class _Level(NamedTuple):
    """For each token and one context length: whether the context has an own share for it, that share, and whence
    the token's probability comes otherwise (context length and share)."""

    own: np.ndarray
    share: np.ndarray
    below: np.ndarray
    base: np.ndarray


def _levels(phrases: _Phrases, counts: np.ndarray, totals: Totals) -> list[_Level]:
    """Test every token against each of its contexts, given the counts of all phrases in all training texts."""
    base = (counts[phrases.at[0]] + 1) / (totals.training + totals.distinct + 1)
    below = np.zeros(len(base), np.int8)
    levels = [_Level(np.ones(len(base), bool), base, below, base)]
    cost = math.log(totals.distinct + 1)
    for k in range(1, len(phrases.at)):
        together, alone = counts[phrases.at[k]], np.maximum(counts[phrases.context(k)], 1)
        share = (together - DISCOUNT) / alone
        own = phrases.whole[k] & (together > 1) & (share > base)
        gain = together[own] * np.log(share[own] / base[own]) - alone[own] * (share[own] - base[own])
        own[own] = gain > cost
        levels.append(_Level(own, share, below, base))
        below, base = np.where(own, np.int8(k), below), np.where(own, share, base)
    return levels


def _context_sums(phrases: _Phrases, levels: list[_Level], tested: np.ndarray) -> np.ndarray:
    """For each phrase as a context: the sum of its own shares, then of what they replace, by context length.

    Only the phrases in ``tested`` count, each once.
    """
    sums = np.zeros((len(phrases.hashes), len(levels)))
    for k, level in enumerate(levels[1:], 1):
        tokens = np.flatnonzero(level.own & tested[phrases.at[k]])
        tokens = tokens[np.unique(phrases.at[k][tokens], return_index=True)[1]]
        context = phrases.context(k)[tokens]
        np.add.at(sums, (context, 0), level.share[tokens])
        np.add.at(sums, (context, 1 + level.below[tokens]), level.base[tokens])
    return sums


def _probabilities(phrases: _Phrases, levels: list[_Level], sums: np.ndarray) -> np.ndarray:
    """Probability of each token after its longest state; ``sums`` hold what own shares leave, then what they replace."""
    found = levels[0].share
    scale = [np.ones(len(found))]
    for k, level in enumerate(levels[1:], 1):
        of_context = sums[phrases.context(k)].astype(np.float64)
        of_context[~phrases.whole[k]] = 0
        replaced = sum(of_context[:, 1 + j] * scale[j] for j in range(k))
        rest = np.where(of_context[:, 0] > 0, of_context[:, 0], 1) / (1 - replaced)
        found = np.where(level.own, level.share, rest * found)
        scale = [s * rest for s in scale] + [np.ones(len(found))]
    return found


def _rows(rows: list[tuple], schema: str) -> pa.Table:
    fields = [field.split() for field in schema.split(", ")]
    columns = zip(*rows) if rows else [[]] * len(fields)
    return pa.table([pa.array(c, {"int": pa.int32(), "binary": pa.binary()}[kind]) for c, (_, kind) in zip(columns, fields)], names=[name for name, _ in fields])


def _sparse(numbers: np.ndarray) -> tuple[bytes, bytes]:
    """Which rows have numbers other than zero, and these."""
    filled = numbers.reshape(len(numbers), -1).any(1)
    return PACKER.compress(np.packbits(filled), asbytes=True), _pack(numbers[filled].ravel())


def _dense(filled: bytes, numbers: bytes, size: int, dtype: type, width: int) -> np.ndarray:
    rows = np.unpackbits(np.frombuffer(PACKER.decompress(filled, -(-size // 8), asbytes=True), np.uint8), count=size).astype(bool)
    out = np.zeros((size, width), dtype)
    out[rows] = _unpack(numbers, int(rows.sum()) * width, dtype).reshape(-1, width)
    return out


def _merge(cells: pa.Table, numbers: np.ndarray, step: int, finish: Callable) -> pa.Table:
    """Add up the ``numbers`` of equal hashes in a bucket and return each block those of its own.

    ``finish`` turns the sums into what is returned, given which blocks are the first with their hash.
    """
    sizes = cells["size"].to_pylist()
    hashes = np.concatenate([np.cumsum(_unpack(x, n, np.uint64), dtype=np.uint64) for x, n in zip(cells["hashes"].to_pylist(), sizes)])
    order = np.argsort(hashes, kind="stable")
    new = np.append(True, hashes[order][1:] != hashes[order][:-1])
    totals = np.add.reduceat(numbers[order], np.flatnonzero(new))[np.cumsum(new) - 1]
    totals = finish(totals, new)
    parts = np.split(totals[np.argsort(order)], np.cumsum(sizes)[:-1])
    bucket = cells["bucket"][0].as_py()
    return _rows([(block, bucket, step, n, *_sparse(part)) for block, n, part in zip(cells["block"].to_pylist(), sizes, parts)], REPLIES)


def _answers(replies: pa.Table, step: int, edges: np.ndarray, dtype: type, width: int) -> np.ndarray:
    """Numbers of a block's phrases from the replies of all buckets."""
    out = np.zeros((edges[-1], width), dtype)
    for row in replies.to_pylist():
        if row["step"] == step:
            out[edges[row["bucket"]] : edges[row["bucket"] + 1]] = _dense(row["filled"], row["numbers"], row["size"], dtype, width)
    return out


def score_texts(docs: DataFrame, learn: Column, depth: int = 2, block_tokens: int = BLOCK_TOKENS) -> tuple[DataFrame, Totals]:
    """Log10 probability of every whole text under a tree of contexts of up to ``depth`` words, and the token counts.

    ``learn`` says which rows of ``docs`` (doc_id, text) train the tree; null counts as no. Returns ``doc_id``, ``n_tokens`` (words
    and the end), ``n_known`` (tokens that training texts have), ``base_score`` (under the root alone) and ``score``.

    A null text is empty: only its end is scored. Repeated rows and null ids are texts like others; without
    training texts every token has probability one; other columns are ignored; no rows give no rows.
    """
    rows = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").cast("string").alias("text"), F.coalesce(learn, F.lit(False)).alias("learn"))
    totals = count_vocabulary(rows)
    n_blocks = max(1, math.ceil(totals.all / block_tokens))
    blocks = rows.withColumn("block", F.pmod(F.xxhash64("doc_id", "text"), F.lit(n_blocks)).cast("int"))
    width = depth + 1

    def phrases_of(block: pa.Table) -> _Phrases:
        return _Phrases(as_bytes(block["text"]), depth, n_blocks, totals.all.bit_length())

    def send(block: pa.Table) -> pa.Table:
        phrases, number = phrases_of(block), block["block"][0].as_py()
        counts = phrases.counts(block["learn"].to_numpy()).astype(np.int32)
        cells = enumerate(zip(phrases.edges[:-1], phrases.edges[1:]))
        return _rows([(bucket, number, j - i, _pack(np.diff(phrases.hashes[i:j], prepend=np.uint64(0))), _pack(counts[i:j])) for bucket, (i, j) in cells if i < j], CELLS)

    def count(cells: pa.Table) -> pa.Table:
        cells = cells.sort_by("block")
        counts = [_unpack(x, n, np.int32) for x, n in zip(cells["numbers"].to_pylist(), cells["size"].to_pylist())]
        one_word = cells["bucket"][0].as_py() >= n_blocks

        def finish(totals: np.ndarray, new: np.ndarray) -> np.ndarray:
            """Negative for the one block that is to test a phrase. One occurrence of a longer phrase tells nothing."""
            totals[new[:, None] & (totals > 1)] *= -1
            return np.where((totals == 1) & (not one_word), 0, totals).astype(np.int32)

        return _merge(cells, np.concatenate(counts)[:, None], 0, finish)

    def test(block: pa.Table, replies: pa.Table) -> pa.Table:
        phrases, number = phrases_of(block), block["block"][0].as_py()
        counts = _answers(replies, 0, phrases.edges, np.int32, 1)[:, 0]
        sums = _context_sums(phrases, _levels(phrases, np.abs(counts), totals), counts < 0)
        cells = enumerate(zip(phrases.edges[:-1], phrases.edges[1:]))
        return _rows([(bucket, number, j - i, *_sparse(sums[i:j])) for bucket, (i, j) in cells if i < j], SUMS)

    def add(cells: pa.Table, sums: pa.Table) -> pa.Table:
        cells, sums = cells.sort_by("block"), sums.sort_by("block")
        parts = [_dense(row["filled"], row["numbers"], row["size"], np.float64, width) for row in sums.to_pylist()]

        def finish(totals: np.ndarray, new: np.ndarray) -> np.ndarray:
            """What the own shares of a state leave, in place of their sum, which single precision would round to one."""
            totals[:, 0] = np.where(totals[:, 0] > 0, 1 - totals[:, 0], 0)
            return totals.astype(np.float32)

        return _merge(cells, np.concatenate(parts), 1, finish)

    def score(block: pa.Table, replies: pa.Table) -> pa.Table:
        phrases = phrases_of(block)
        levels = _levels(phrases, np.abs(_answers(replies, 0, phrases.edges, np.int32, 1)[:, 0]), totals)
        chance = _probabilities(phrases, levels, _answers(replies, 1, phrases.edges, np.float32, width))
        is_token = phrases.whole[1]
        text = np.repeat(np.arange(block.num_rows), np.diff(phrases.first))[is_token]
        add_up = lambda x: np.bincount(text, x[is_token], block.num_rows)
        known = levels[0].share > 1.5 / (totals.training + totals.distinct + 1)
        n_tokens = pa.array(np.diff(phrases.first) - 1, pa.int64())
        columns = [block["doc_id"], n_tokens, pa.array(add_up(known).astype(np.int64)), pa.array(add_up(np.log10(levels[0].share))), pa.array(add_up(np.log10(chance)))]
        return pa.table(columns, names=["doc_id", "n_tokens", "n_known", "base_score", "score"])

    texts = blocks.groupBy("block")
    cells = texts.applyInArrow(send, CELLS).groupBy("bucket")
    counts = cells.applyInArrow(count, REPLIES)
    sums = texts.cogroup(counts.groupBy("block")).applyInArrow(test, SUMS)
    sums = cells.cogroup(sums.groupBy("bucket")).applyInArrow(add, REPLIES)
    return texts.cogroup(counts.union(sums).groupBy("block")).applyInArrow(score, RESULT), totals

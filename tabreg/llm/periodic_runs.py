"""Find stretches of text that repeat themselves, such as looped sentences, and collapse them.

A run is a stretch of words with a smallest period q, at least four periods and six words long, that no
neighbouring word extends. Short periods are found by comparing the text with itself at every lag. For longer
ones, each doubling of the period is a scale: passages as long as the scale get Rabin-Karp hashes, and each
window keeps the place of its least hash. Inside a run the same minima come back one period later, so two
neighbouring places of an equal minimum seed a run, which is then extended to both sides by binary search on
hashes of longer and longer stretches.

Documents are independent, so no rows are shuffled. Words are equal if their 64-bit hashes are.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabreg.llm.textspans import WORD_BASE, as_bytes, mix, slices, split_words, word_hashes

LEAST_WORDS = 6
LEAST_PERIODS = 4
#: Longest period found by comparing every lag; a power of two.
SHORT_PERIOD = 16
RUN = "struct<start:bigint,length:bigint,period:bigint>"
RESULT = f"doc_id bigint, n_words bigint, runs array<{RUN}>, text string"


class _Prefixes:
    """Hashes of any stretches of one sequence in constant time each."""

    def __init__(self, values: np.ndarray):
        n = len(values) + 1
        up = np.full(n, WORD_BASE, np.uint64)
        down = np.full(n, pow(WORD_BASE, -1, 1 << 64), np.uint64)
        up[0] = down[0] = 1
        up, self.down = np.cumprod(up), np.cumprod(down)
        self.total = np.append(np.uint64(0), np.cumsum(values * up[:-1], dtype=np.uint64))

    def hashes(self, starts: np.ndarray, lengths: np.ndarray | int) -> np.ndarray:
        return (self.total[starts + lengths] - self.total[starts]) * self.down[starts]


def _lag_runs(words: np.ndarray, period: int) -> np.ndarray:
    """(start, length, period) of every stretch of enough words that equal those ``period`` further on."""
    edges = np.flatnonzero(np.diff(words[period:] == words[:-period], prepend=False, append=False))
    starts, lengths = edges[::2], edges[1::2] - edges[::2] + period
    long = lengths >= max(LEAST_WORDS, LEAST_PERIODS * period)
    return np.column_stack([starts[long], lengths[long], np.full(long.sum(), period)])


def _window_minima(values: np.ndarray, width: int) -> np.ndarray:
    """Places of the least value (the leftmost, if equal) of each window of ``width``, a power of two."""
    at = np.arange(len(values))
    step = 1
    while step < width:
        left, right = at[:-step], at[step:]
        at = np.where(values[right] < values[left], right, left)
        step *= 2
    return at[np.append(True, at[1:] != at[:-1])[: len(at)]]


def _extend(prefixes: _Prefixes, left: np.ndarray, right: np.ndarray, limit: int, forward: bool) -> np.ndarray:
    """How many words from ``left`` on (or before it) equal those from ``right`` on (or before it)."""
    n = len(prefixes.total) - 1
    room = n - right if forward else left
    same = np.zeros(len(left), np.int64)
    step = 1 << limit.bit_length()
    while step:
        longer = same + step
        fits = longer <= room
        length = np.where(fits, longer, 0)
        a, b = (left, right) if forward else (left - length, right - length)
        equal = fits & (prefixes.hashes(a, length) == prefixes.hashes(b, length))
        same[equal] = longer[equal]
        step //= 2
    return same


def _scale_runs(words: np.ndarray, prefixes: _Prefixes, scale: int) -> np.ndarray:
    """Runs with a period above half of ``scale`` and up to it, from minima that come back.

    A passage of ``scale`` words recurs inside a run only after whole periods, and a window of half the scale
    fits the run twice, one period apart. So each run holds a pair of neighbouring equal minima.
    """
    if len(words) < LEAST_PERIODS * (scale // 2 + 1):
        return np.zeros((0, 3), np.int64)
    values = mix(prefixes.hashes(np.arange(len(words) - scale + 1), scale))
    at = _window_minima(values, scale // 2)
    at = at[np.argsort(values[at], kind="stable")]
    period = np.diff(at)
    pair = (values[at[1:]] == values[at[:-1]]) & (period > scale // 2) & (period <= scale)
    left, right, period = at[:-1][pair], at[1:][pair], period[pair]
    before = _extend(prefixes, left, right, len(words), forward=False)
    after = _extend(prefixes, left, right, len(words), forward=True)
    found = np.column_stack([left - before, before + after + period, period])
    return found[found[:, 1] >= LEAST_PERIODS * period]


def find_runs(words: np.ndarray, longest: int | None = None) -> np.ndarray:
    """(start, length, period) of all runs in a sequence of 64-bit values, by start, then period.

    ``longest`` bounds the length of a run, if known. A stretch of four periods also repeats after every multiple
    of its period that is short enough; only the smallest counts.
    """
    longest = longest or len(words)
    found = [_lag_runs(words, q) for q in range(1, min(SHORT_PERIOD, longest // LEAST_PERIODS) + 1)]
    scale = 2 * SHORT_PERIOD
    if longest >= LEAST_PERIODS * (SHORT_PERIOD + 1):
        prefixes = _Prefixes(words)
        while longest >= LEAST_PERIODS * (scale // 2 + 1):
            found.append(_scale_runs(words, prefixes, scale))
            scale *= 2
    runs = np.concatenate([np.zeros((0, 3), np.int64), *found])
    runs = runs[np.lexsort((runs[:, 2], runs[:, 1], runs[:, 0]))]
    first = np.append(True, (runs[1:, :2] != runs[:-1, :2]).any(1))[: len(runs)]
    runs = runs[first]
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def _part_runs(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Runs of many texts at once, the text each lies in, and each text's number of words.

    Between two texts stands a value that occurs nowhere else, which ends every run.
    """
    words = split_words(texts)
    n_words = np.diff(words.first)
    at = words.first[1:] + np.arange(len(texts))
    values = np.zeros(len(words.starts) + len(texts), np.uint64)
    is_word = np.ones(len(values), bool)
    is_word[at] = False
    values[is_word] = word_hashes(words)
    values[at] = mix(np.arange(1, len(texts) + 1, dtype=np.uint64) * np.uint64(WORD_BASE))
    runs = find_runs(values, int(n_words.max(initial=0)))
    owner = np.searchsorted(at, runs[:, 0])
    runs[:, 0] -= np.append(0, at + 1)[owner]
    return runs, owner, n_words


def _collapse(text: bytes, runs: np.ndarray) -> bytes:
    """The words of ``text`` joined by one blank, without those after the first period of a run."""
    words = text.split()
    if len(runs):
        edge = np.zeros(len(words) + 1, np.int64)
        np.add.at(edge, runs[:, 0] + runs[:, 2], 1)
        np.add.at(edge, runs[:, 0] + runs[:, 1], -1)
        words = [words[i] for i in np.flatnonzero(np.cumsum(edge[:-1]) == 0)]
    return b" ".join(words)


def collapse_runs(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``n_words``, ``runs`` (by start, then period) and ``text`` without repetitions, for each document.

    The text keeps the first period of each run and all words outside of runs, joined by one blank. Places count
    words from 0. A null or empty text has no words and no runs and comes back empty; repeated rows and null ids
    are rows like others; other columns are ignored; no rows give no rows.
    """

    def collapse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = as_bytes(batch["text"])
            for begin, part in slices(texts):
                runs, owner, n_words = _part_runs(part)
                edges = np.searchsorted(owner, np.arange(len(part) + 1))
                kept = [_collapse(text, runs[i:j]) for text, i, j in zip(part, edges[:-1], edges[1:])]
                fields = pa.StructArray.from_arrays([pa.array(c, pa.int64()) for c in runs.T.copy()], ["start", "length", "period"])
                lists = pa.ListArray.from_arrays(pa.array(edges.astype(np.int32)), fields)
                ids = batch["doc_id"].slice(begin, len(part))
                yield pa.record_batch([ids, pa.array(n_words, pa.int64()), lists, pa.array(kept, pa.binary()).cast(pa.string())], names=["doc_id", "n_words", "runs", "text"])

    rows = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return rows.mapInArrow(collapse, RESULT)


def run_report(docs: DataFrame) -> DataFrame:
    """For each document the number of runs, the one with most periods, and digests of all runs and of the collapsed text.

    ``exponent_milli`` is the length in thousandths of a period. Equal shares go to the earliest run, then to the
    shortest period. Documents without runs have null there.
    """
    fewer = lambda best, run: best.isNull() | (best["length"] * run["period"] < run["length"] * best["period"])
    best = F.aggregate("runs", F.lit(None).cast(RUN), lambda best, run: F.when(fewer(best, run), run).otherwise(best))
    listed = F.transform("runs", lambda r: F.concat_ws(",", r["start"].cast("string"), r["length"].cast("string"), r["period"].cast("string")))
    found = collapse_runs(docs).withColumn("best", best)
    return found.select(
        "doc_id",
        F.size("runs").cast("bigint").alias("n_runs"),
        "best.start",
        "best.length",
        "best.period",
        F.expr("best.length * 1000 div best.period").alias("exponent_milli"),
        F.sha2(F.concat_ws("", F.transform(listed, lambda x: F.concat(x, F.lit("\n")))), 256).alias("runs_sha256"),
        F.sha2("text", 256).alias("collapsed_sha256"),
    )

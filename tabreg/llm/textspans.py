"""Words and rolling hashes of many texts at once, as NumPy arrays over their UTF-8 bytes.

A word is a maximal run of bytes other than blank, tab, newline, vertical tab, form feed and carriage
return. All functions work on slices of bounded size, so their working arrays stay a small multiple of
the slice and only a single text longer than the slice makes them larger.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 20
IS_SPACE = np.zeros(256, bool)
IS_SPACE[[9, 10, 11, 12, 13, 32]] = True
TO_LOWER = np.arange(256, dtype=np.uint8)
TO_LOWER[65:91] += 32
#: Odd 64-bit multipliers of the two rolling hashes.
BYTE_BASE = 0x9E3779B97F4A7C15
WORD_BASE = 0xD6E8FEB86659FD93


class Words(NamedTuple):
    """``data`` holds every text followed by one blank; ``first[i]:first[i + 1]`` are text i's words."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray


def as_bytes(column: pa.Array | pa.ChunkedArray) -> list[bytes]:
    """UTF-8 bytes of each text; a null text counts as empty."""
    return [b"" if x is None else x for x in column.cast(pa.binary()).to_pylist()]


def slices(texts: list[bytes], limit: int = SLICE_BYTES) -> Iterator[tuple[int, list[bytes]]]:
    """Consecutive texts of about ``limit`` bytes together, each slice with the index of its first."""
    begin, held = 0, 0
    for i, text in enumerate(texts):
        if held and held + len(text) > limit:
            yield begin, texts[begin:i]
            begin, held = i, 0
        held += len(text) + 1
    if begin < len(texts):
        yield begin, texts[begin:]


def join_texts(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """All texts in one array, each followed by a blank, and where each begins (with the end last)."""
    data = np.frombuffer(b" ".join([*texts, b""]), np.uint8)
    offsets = np.zeros(len(texts) + 1, np.int64)
    np.cumsum([len(x) + 1 for x in texts], out=offsets[1:])
    return data, offsets


def split_words(texts: list[bytes], lower: bool = False, blanks: np.ndarray = IS_SPACE) -> Words:
    """Words of ``texts`` between the bytes that ``blanks`` names; with ``lower``, A-Z count as a-z."""
    data, offsets = join_texts(texts)
    if lower:
        data = TO_LOWER[data]
    space = blanks[data]
    edges = np.flatnonzero(space[1:] != space[:-1]) + 1
    if len(data) and not space[0]:
        edges = np.concatenate([[0], edges])
    starts, ends = edges[::2], edges[1::2]
    return Words(data, starts, ends, np.searchsorted(starts, offsets))


@lru_cache(4)
def _powers(base: int, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of ``base`` and of its inverse modulo 2**64, ``2**bits`` of each."""
    out = []
    for b in (base, pow(base, -1, 1 << 64)):
        p = np.ones(1 << bits, np.uint64)
        for k in range(bits):
            p[1 << k : 2 << k] = p[: 1 << k] * np.uint64(pow(b, 1 << k, 1 << 64))
        out.append(p)
    return out[0], out[1]


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes, so that any of them can pick a bucket."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def span_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray, base: int) -> np.ndarray:
    """Polynomial (Rabin-Karp) hash of ``values[starts[i]:ends[i]]`` for every i, from one running sum."""
    up, down = _powers(base, max(20, int(len(values)).bit_length()))
    total = np.zeros(len(values) + 1, np.uint64)
    np.cumsum((values.astype(np.uint64) + np.uint64(1)) * up[: len(values)], out=total[1:])
    return mix((total[ends] - total[starts]) * down[starts])


def word_hashes(words: Words) -> np.ndarray:
    return span_hashes(words.data, words.starts, words.ends, BYTE_BASE)

"""Token counts and token ids of whole corpora, with most words looked up instead of merged.

The vocabulary's strings are tried once: those that the tokenizer turns into a single token are proven, and
their pre-tokens are counted directly. Only other words go through the tokenizer's merges, each distinct one
once while it is remembered. This needs a tokenizer that drops white space and splits letters from
punctuation, which ``WordTokenizer`` checks.
"""

from __future__ import annotations

import json
import os
import unicodedata
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tabreg.llm.textspans import as_bytes, slices

#: Words remembered in a task; the first ones stay, and frequent words come early.
REMEMBERED = 400_000
MARKS = (".", ",")
#: Words of letters given to the tokenizer as one text.
JOINED = 256


def _end_suffix(definition: str) -> str:
    return json.loads(definition)["model"].get("end_of_word_suffix") or ""


def proven_words(definition: str) -> dict[str, int]:
    """Lower-case vocabulary words that alone make exactly one token, with its id."""
    tokenizer, suffix = Tokenizer.from_str(definition), _end_suffix(definition)
    words = [w for t in tokenizer.get_vocab() if t.endswith(suffix) and (w := t[: len(t) - len(suffix)]).isascii() and (w in MARKS or w.isalpha() and w == w.lower())]
    found = tokenizer.encode_batch_fast(words, add_special_tokens=False)
    return {w: e.ids[0] for w, e in zip(words, found) if len(e) == 1}


def _lists(sizes: np.ndarray, values: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(sizes)).astype(np.int32)), pa.array(values.astype(np.int32)))


@lru_cache
def _unstable_letters() -> str:
    """A pattern of the letters that become more than letters once composed or in lower case."""
    letters = filter(str.isalpha, map(chr, range(0x30000)))
    return "[" + "".join(c for c in letters if not unicodedata.normalize("NFC", c).lower().isalpha()) + "]"


def _letters(words: pa.Array) -> pa.Array:
    """Which words are letters alone, and stay so when the tokenizer normalises them."""
    return pc.and_not(pc.utf8_is_alpha(words), pc.match_substring_regex(words, _unstable_letters()))


class WordTokenizer:
    """Token ids of single words."""

    def __init__(self, definition: str, proven: dict[str, int]):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_str(definition)
        split = self.tokenizer.encode_batch_fast(["a b", "ab.", "ab", ".", "b", "a", "A"], add_special_tokens=False)
        whole, marked, ab, dot, b, a, upper = (x.ids for x in split)
        if whole != a + b or marked != ab + dot or upper != a:
            raise ValueError("the tokenizer must drop white space, ignore case and split punctuation from letters")
        suffix = _end_suffix(definition)
        self.ends_word = np.zeros(self.tokenizer.get_vocab_size(), bool)
        if suffix:
            self.ends_word[[i for t, i in self.tokenizer.get_vocab().items() if t.endswith(suffix)]] = True
        self.marks = np.array([self.tokenizer.encode(m, add_special_tokens=False).ids[0] for m in MARKS])
        self.known = pa.array(list(proven), pa.string())
        self.known_ids = _lists(np.ones(len(proven), np.int64), np.array(list(proven.values())))

    def _encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        found = [e.ids for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
        return np.array([len(x) for x in found], np.int64), np.fromiter(chain.from_iterable(found), np.int32)

    def _merge(self, words: pa.Array) -> pa.ListArray:
        """Ids of words that aren't known. Words of letters go many at a time, told apart by their last tokens."""
        letters = _letters(words).to_numpy(zero_copy_only=False)
        plain = words.filter(pa.array(letters)).to_pylist()
        values = self._encode([" ".join(plain[i : i + JOINED]) for i in range(0, len(plain), JOINED)])[1]
        last = np.flatnonzero(self.ends_word[values])
        if len(last) != len(plain):  # a vocabulary that doesn't mark the ends of words
            return _lists(*self._encode(words.to_pylist()))
        sizes, others = self._encode(words.filter(pa.array(~letters)).to_pylist())
        place = np.argsort(np.append(np.flatnonzero(letters), np.flatnonzero(~letters)))
        return _lists(np.append(np.diff(last, prepend=-1), sizes), np.append(values, others)).take(pa.array(place))

    def ids(self, words: pa.Array) -> pa.ListArray:
        """Ids of each word. A mark after letters is a pre-token of its own, so the letters are looked up without it."""
        stem = pc.utf8_slice_codeunits(words, 0, -1)
        mark = pc.index_in(pc.utf8_slice_codeunits(words, -1), pa.array(MARKS))
        marked = pc.and_(pc.is_valid(mark), _letters(stem))
        stem = pc.if_else(marked, stem, words)
        stem = pc.if_else(pc.utf8_is_alpha(stem), pc.ascii_lower(stem), stem).dictionary_encode()
        place = pc.index_in(stem.dictionary, self.known)
        new = stem.dictionary.filter(pc.is_null(place))
        known, ids = pa.concat_arrays([self.known, new]), pa.concat_arrays([self.known_ids, self._merge(new)])
        at = pc.fill_null(place, -1).to_numpy().copy()
        at[at < 0] = len(self.known) + np.arange(len(new))
        if len(self.known) < REMEMBERED:
            self.known, self.known_ids = known, ids
        found = ids.take(pa.array(at[stem.indices.to_numpy()]))
        marked = marked.to_numpy(zero_copy_only=False)
        ends = found.offsets.to_numpy()[1:]
        values = np.insert(found.values.to_numpy(), ends[marked], self.marks[mark.filter(pa.array(marked)).to_numpy()])
        return _lists(np.diff(found.offsets.to_numpy()) + marked, values)


_ready: dict[str, WordTokenizer] = {}


def ready_tokenizer(definition: str, proven: dict[str, int]) -> WordTokenizer:
    """This process's tokenizer, which remembers words from one task to the next."""
    if definition not in _ready:
        _ready.clear()
        _ready[definition] = WordTokenizer(definition, proven)
    return _ready[definition]


def _words(texts: list[bytes]) -> tuple[np.ndarray, pa.DictionaryArray]:
    """Where each text's words begin (with the end last), and all words as places in a list of distinct ones."""
    words = pc.ascii_split_whitespace(pa.array(texts, pa.binary()).cast(pa.string()))
    filled = words.flatten()
    full = pc.greater(pc.binary_length(filled), 0)
    before = np.append(0, np.cumsum(full.to_numpy(zero_copy_only=False)))
    return before[words.offsets.to_numpy() - words.offsets[0].as_py()], filled.filter(full).dictionary_encode()


def encode_texts(tokenizer: WordTokenizer, texts: list[bytes]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each slice of ``texts``: ids of all its words, and where each text's ids begin (with the end last)."""
    for _, part in slices(texts, 4 << 20):
        first, words = _words(part)
        found = tokenizer.ids(words.dictionary).take(words.indices)
        yield found.values.to_numpy(), found.offsets.to_numpy()[first].astype(np.int64)


def count_texts(tokenizer: WordTokenizer, texts: list[bytes]) -> np.ndarray:
    out = [np.zeros(0, np.int64)]
    for _, part in slices(texts, 4 << 20):
        first, words = _words(part)
        sizes = np.diff(tokenizer.ids(words.dictionary).offsets.to_numpy()).astype(np.int64)
        out.append(np.diff(np.append(0, np.cumsum(sizes[words.indices.to_numpy()]))[first]))
    return np.concatenate(out)


def shared_tokenizer(docs: DataFrame, path: str):
    """The tokenizer file's text and its proven words, sent to each machine once; both are as large as the vocabulary."""
    with open(path, encoding="utf-8") as file:
        definition = file.read()
    return docs.sparkSession.sparkContext.broadcast((definition, proven_words(definition)))


def count_tokens(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """``doc_id``, ``n_bytes`` (UTF-8) and ``n_tokens`` of every whole text, without special tokens around it.

    A null text counts as empty and has no tokens; rows may repeat, and each is counted. Other columns are
    ignored; no rows give no rows.
    """
    shared = shared_tokenizer(docs, tokenizer_path)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = ready_tokenizer(*shared.value)
        for batch in batches:
            texts = as_bytes(batch["text"])
            yield pa.record_batch([batch["doc_id"], pa.array([len(x) for x in texts], pa.int64()), pa.array(count_texts(tokenizer, texts))], names=["doc_id", "n_bytes", "n_tokens"])

    docs = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return docs.mapInArrow(count, "doc_id bigint, n_bytes bigint, n_tokens bigint")

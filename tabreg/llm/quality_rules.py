"""Quality rules for documents whose limits adapt to each language and source.

Fixed cutoffs suit one kind of text. Here, mergeable quantile sketches describe what is usual for a language and
source, and a document fails where it lies far outside. A sketch counts values in logarithmic bins, so that merging is
adding and reruns agree. The smaller a group, the more its limits lean on those of its language, and these on those of
the corpus. All steps are built-in Spark functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tabreg.llm.shared_folder import stored

BLANKS = "[\\x20\\x09-\\x0D]+"
SYMBOLS = "#*$%&|<>"
MIN_WORDS = 50
#: A group of this many documents leans on its own texts and on its language by halves.
LEAN = 200
#: A document fails beyond the median by more than this many times the distance from the median to the upper quantile.
REACH = 5.0
UPPER = 0.9
#: Relative width of a sketch's bins.
BIN = 0.002
#: The bin of zero lies below those of all positive doubles.
ZERO_BIN = -1_000_000
MEASURES = ("word_length", "symbols_per_word", "repeated_words", "repeated_lines")


def _repeated(words: str, size: int = 3) -> tuple[dict[str, Column], ...]:
    """Columns, step by step, that end in n_repeat_words: words in windows that occur twice or more."""
    windows = F.when(F.size(words) >= size, F.slice(F.transform(words, lambda w, i: F.xxhash64(w, *(F.get(words, i + k) for k in range(1, size)))), 1, F.size(words) - size + 1)).otherwise(F.array().cast("array<bigint>"))
    placed = F.when(F.size(F.array_distinct("__windows")) < F.size("__windows"), F.array_sort(F.transform("__windows", lambda h, i: F.struct(h.alias("h"), i.alias("i")))))
    near = lambda x, i: F.coalesce(x["h"] == F.get("__placed", i)["h"], F.lit(False))
    twice = F.array_sort(F.transform(F.filter("__placed", lambda x, i: near(x, i - 1) | near(x, i + 1)), lambda x: x["i"]))
    start = F.struct(F.lit(-size).alias("last"), F.lit(0).cast("bigint").alias("n"))
    covered = F.aggregate("__twice", start, lambda s, i: F.struct(i.alias("last"), (s["n"] + F.least(F.lit(size), i - s["last"])).alias("n")), lambda s: s["n"])
    return {"__windows": windows}, {"__placed": placed}, {"__twice": twice}, {"n_repeat_words": F.coalesce(covered, F.lit(0).cast("bigint"))}


def text_measures(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``lang``, ``source`` and the counts of every whole text; null counts as empty."""
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    rows = docs.select("doc_id", F.col("lang").cast("string").alias("lang"), F.col("source").cast("string").alias("source"), text.alias("__text"))
    rows = rows.withColumn("__words", F.filter(F.split("__text", BLANKS), lambda w: w != ""))
    rows = rows.withColumn("__lines", F.filter(F.split("__text", "\n"), lambda x: x.rlike("[^\\x20\\x09-\\x0D]")))
    without = lambda chars: F.length("__text") - F.length(F.translate("__text", chars, ""))
    rows = rows.select(
        "doc_id", "lang", "source", "__words",
        F.size("__words").cast("bigint").alias("n_words"),
        (F.length("__text") - without(" \t\n\x0b\f\r")).cast("bigint").alias("word_chars"),
        without(SYMBOLS).cast("bigint").alias("n_symbols"),
        F.size("__lines").cast("bigint").alias("n_lines"),
        (F.size("__lines") - F.size(F.array_distinct("__lines"))).cast("bigint").alias("n_dup_lines"),
    )
    for step in _repeated("__words"):
        rows = rows.withColumns(step)
    return rows.select("doc_id", "lang", "source", "n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words")


def _reach(cells: DataFrame, by: list[str], name: str) -> DataFrame:
    """Documents and limit of each measure by group, from the merged sketches; a group has at most as many rows as bins."""
    cells = cells.groupBy(*by, "measure", "bin").agg(F.sum("n").alias("n"))
    group = Window.partitionBy(*by, "measure")
    cells = cells.withColumns({"below": F.sum("n").over(group.orderBy("bin")), "all": F.sum("n").over(group)})
    value = lambda share: F.min(F.when(F.col("below") >= share * F.col("all"), F.when(F.col("bin") == ZERO_BIN, 0.0).otherwise(F.exp(F.col("bin") * BIN))))
    limit = value(0.5) + REACH * (value(UPPER) - value(0.5))
    return cells.groupBy(*by, "measure").agg(F.max("all").alias(f"n_{name}"), limit.alias(f"limit_{name}"))


def fit_limits(measured: DataFrame) -> DataFrame:
    """For each ``__lang`` and ``__source``, the highest value that each measure may have (``max_...``).

    Texts that fail the base rules say nothing about what is usual; a group of only such texts has no limits.
    """
    long = measured.where("NOT base_failed").select("lang", "source", F.inline(F.array(*(F.struct(F.lit(m).alias("measure"), F.col(m).alias("v")) for m in MEASURES))))
    place = F.when(F.col("v") > 0, F.round(F.log("v") / BIN).cast("int")).otherwise(ZERO_BIN)
    cells = stored(long.groupBy("lang", "source", "measure", place.alias("bin")).agg(F.count("*").alias("n")), "sketches")
    lang = _reach(cells, ["lang"], "lang").withColumnsRenamed({"lang": "__l", "measure": "__m"})
    both = _reach(cells, ["lang", "source"], "own").join(lang, F.col("lang").eqNullSafe(F.col("__l")) & (F.col("measure") == F.col("__m")))
    both = both.join(_reach(cells, [], "corpus"), "measure")
    lean = lambda name, on: (F.col(f"n_{name}") * F.col(f"limit_{name}") + LEAN * on) / (F.col(f"n_{name}") + LEAN)
    limit = lean("own", lean("lang", F.col("limit_corpus")))
    return both.groupBy(F.col("lang").alias("__lang"), F.col("source").alias("__source")).agg(*(F.max(F.when(F.col("measure") == m, limit)).alias(f"max_{m}") for m in MEASURES))


def judge_quality(docs: DataFrame) -> DataFrame:
    """Counts of every document, ``base_failed`` and ``kept``.

    A document fails the base rules with fewer than 50 words, or with over half its words in repeated three-word
    windows. Others are kept if no measure exceeds the limit of their language and source, null being one of each.
    A single symbol or repeated line is never held against a text. Null and empty texts fail; repeated rows are judged alike and counted; no rows give no rows.
    """
    share = lambda found, of: F.when(F.col(of) > 0, F.greatest(found, F.lit(0)) / F.col(of)).otherwise(0.0)
    measured = text_measures(docs).withColumns({
        "word_length": share(F.col("word_chars"), "n_words"), "repeated_words": share(F.col("n_repeat_words"), "n_words"),
        "symbols_per_word": share(F.col("n_symbols") - 1, "n_words"), "repeated_lines": share(F.col("n_dup_lines") - 1, "n_lines"),
        "base_failed": (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words")),
    })
    measured = stored(measured, "measures")
    joined = measured.join(fit_limits(measured), F.col("lang").eqNullSafe(F.col("__lang")) & F.col("source").eqNullSafe(F.col("__source")), "left")
    usual = ~F.col("base_failed")
    for m in MEASURES:
        usual &= F.col(m) <= F.col(f"max_{m}")
    return joined.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", F.coalesce(usual, F.lit(False)).alias("kept"))

"""Exact order statistics within groups, in bounded memory.

A sort would put a group into one task, and an exact percentile keeps every distinct value of a group in memory.
Here each pass counts a group's values in buckets and keeps only the bucket that holds the wanted rank, until that
holds a single value. Memory grows with groups and buckets, never with rows. Groups are categories, so that their
ranges fit the driver.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Bucket counts that one pass may send to the driver.
BUCKETS = 65_536


def order_statistics(values: DataFrame, by: list[str], value: str, ranks: Callable[[int], Iterable[int]]) -> dict[tuple, tuple[int, dict[int, float]]]:
    """For each group its size and its values at ``ranks(size)``, rank 1 being the smallest.

    Null and NaN values are left out, and so are groups without others; ranks outside 1 to the size are ignored.
    Null is a group of its own in each column of ``by``.
    """
    spark = values.sparkSession
    rows = values.select(F.struct(*by, F.lit(0).alias("_")).alias("g"), F.col(value).cast("double").alias("v")).where("v IS NOT NULL AND NOT isnan(v)")
    found: dict[tuple, tuple[int, dict[int, float]]] = {}
    spans: dict[tuple, list[tuple[int, int]]] = {}  # group, low and high: ranks, each with its place in that range
    for r in rows.groupBy("g").agg(F.count("*").alias("n"), F.min("v").alias("lo"), F.max("v").alias("hi")).collect():
        found[tuple(r["g"])[:-1]] = r["n"], {}
        spans[r["g"], r["lo"], r["hi"]] = [(k, k) for k in set(ranks(r["n"])) if 1 <= k <= r["n"]]
    group_type = rows.schema["g"].dataType.simpleString()
    for turn in count():
        for (g, lo, _), wanted in [s for s in spans.items() if s[0][1] == s[0][2]]:
            found[tuple(g)[:-1]][1].update((k, lo) for k, _ in wanted)
        spans = {s: wanted for s, wanted in spans.items() if s[1] != s[2] and wanted}
        if not spans:
            return found
        keys = list(spans)
        table = spark.createDataFrame([(i, *s) for i, s in enumerate(keys)], f"i int, h {group_type}, lo double, hi double")
        within = rows.join(F.broadcast(table), F.col("g").eqNullSafe(F.col("h")) & F.col("v").between(F.col("lo"), F.col("hi")))
        buckets = max(16, BUCKETS // len(keys))
        cells = within.groupBy("i", _bucket(buckets, even=turn % 2 == 0).alias("b")).agg(F.count("*").alias("n"), F.min("v").alias("lo"), F.max("v").alias("hi"))
        spans = _narrowed(keys, spans, cells.collect())


def _bucket(buckets: int, even: bool) -> Column:
    """The bucket of ``v`` between ``lo`` and ``hi``, of even widths or, for values far apart, of even widths in their logarithm."""
    scale = (lambda x: x / 2) if even else (lambda x: F.signum(x) * F.log1p(F.abs(x)))
    v, lo, hi = (scale(F.col(c)) for c in ("v", "lo", "hi"))
    share = F.coalesce(F.try_divide(v - lo, hi - lo), F.lit(0.0))
    return F.least(F.lit(buckets - 1), F.floor(F.when(F.isnan(share), 0.0).otherwise(share) * buckets).cast("int"))


def _narrowed(keys: list, spans: dict, cells: list) -> dict:
    """The ranges of the buckets that hold the wanted ranks."""
    by_span: dict[int, list] = {}
    for cell in sorted(cells, key=lambda c: (c["i"], c["b"])):
        by_span.setdefault(cell["i"], []).append(cell)
    out: dict[tuple, list[tuple[int, int]]] = {}
    for i, own in by_span.items():
        for k, place in spans[keys[i]]:
            for cell in own:
                if place <= cell["n"]:
                    out.setdefault((keys[i][0], cell["lo"], cell["hi"]), []).append((k, place))
                    break
                place -= cell["n"]
    return out


def quantiles(values: DataFrame, by: list[str], value: str, shares: list[float]) -> dict[tuple, tuple[int, list[float]]]:
    """For each group its size and exact quantiles, interpolated between the two nearest values."""
    around = lambda n: {k for p in shares for k in (math.floor((n - 1) * p) + 1, math.ceil((n - 1) * p) + 1)}
    out = {}
    for g, (n, at) in order_statistics(values, by, value, around).items():
        found = []
        for p in shares:
            place = (n - 1) * p
            low = math.floor(place)
            low_value, high_value = at[low + 1], at[math.ceil(place) + 1]
            found.append(low_value if low_value == high_value else (low + 1 - place) * low_value + (place - low) * high_value)
        out[g] = n, found
    return out

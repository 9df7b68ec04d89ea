"""Column expressions used across operators.

All of them are built-in Spark SQL expressions, so they stay inside
whole-stage code generation and never call Python per row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabreg.spec import DEFAULT_SEED

# Spark and DuckDB agree on this 60-bit integer: the first 15 hex digits of
# md5('<seed>:<purpose>:<key>') read as a number.
HASH_BITS = 60


def hash_rank_key(key: Column | str, purpose: str, seed: int = DEFAULT_SEED) -> Column:
    """Seeded pseudo-random integer of a key, the same on any engine.

    Ordering by ``(hash_rank_key, key)`` is a reproducible shuffle that does
    not depend on row order or partitioning.
    """
    key = F.col(key) if isinstance(key, str) else key
    text = F.concat(F.lit(f"{seed}:{purpose}:"), key.cast("string"))
    return F.conv(F.substring(F.md5(text), 1, 15), 16, 10).cast("bigint")


def finite(c: Column | str) -> Column:
    """True for a number that is neither null, NaN nor infinite."""
    c = F.col(c) if isinstance(c, str) else c
    return c.isNotNull() & ~F.isnan(c) & (F.abs(c) < F.lit(float("inf")))


def valid_positive(c: Column | str) -> Column:
    """A usable target: finite and above zero (NaN compares above all numbers)."""
    c = F.col(c) if isinstance(c, str) else c
    return F.coalesce(finite(c) & (c > 0), F.lit(False))


def adjusted_skew(c: Column | str) -> Column:
    """Sample skewness with the bias adjustment sqrt(n(n-1))/(n-2).

    Spark's ``skewness`` is the population form m3 / m2^1.5.  Null when
    there are fewer than three values or no variance.
    """
    c = F.col(c) if isinstance(c, str) else c
    n = F.count(c).cast("double")
    return F.when((n >= 3) & (F.var_pop(c) > 0),
                  F.skewness(c) * F.sqrt(n * (n - 1)) / (n - 2))


def pearson(a: Column | str, b: Column | str) -> Column:
    """Pearson r over rows where both sides are non-null.

    Null when either side has no variance or fewer than two rows, instead
    of the error ANSI mode raises for a zero divisor.
    """
    a = F.col(a) if isinstance(a, str) else a
    b = F.col(b) if isinstance(b, str) else b
    sxy = F.regr_sxy(a, b)
    sxx = F.regr_sxx(a, b)
    syy = F.regr_syy(a, b)
    return F.when((sxx > 0) & (syy > 0), F.try_divide(sxy, F.sqrt(sxx * syy)))


def unpivot_columns(df: DataFrame, ids: list[str], columns: list[str], name: str = "feature",
                    value: str = "value", cast: str | None = None) -> DataFrame:
    """Long form (ids..., name, value) of ``columns`` in one pass, no shuffle."""
    cols = [F.col(c).cast(cast).alias(c) if cast else F.col(c) for c in columns]
    wide = df.select(*[F.col(i) for i in ids], *cols)
    return wide.unpivot(ids, columns, name, value)


def broadcast_if_small(df: DataFrame, max_rows: int = 1_000_000) -> DataFrame:
    """Broadcast hint only when the table is proven small.

    Counts at most ``max_rows + 1`` rows of ``df``; when it fits, the result
    is marked for a broadcast join, otherwise it is returned as is and the
    join shuffles both sides.
    """
    if df.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(df)
    return df


def drop_copies(df: DataFrame, key: str) -> DataFrame:
    """Equal rows once, as ``dropDuplicates`` gives them.

    Only rows whose key repeats can have copies. While such keys are few, all
    other rows stay where they are and only these are shuffled.
    """
    again = df.groupBy(F.col(key).alias("_again")).count().where("count > 1").select("_again").persist()
    few = broadcast_if_small(again)
    if few is again:
        return df.dropDuplicates()
    same = F.col(key).eqNullSafe(F.col("_again"))
    return df.join(few, same, "left_anti").unionByName(df.join(few, same, "left_semi").dropDuplicates().persist())

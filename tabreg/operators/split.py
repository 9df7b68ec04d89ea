"""Reproducible holdout, exclusion and fold splits by hash rank.

A split is "sort the distinct keys by ``(H(purpose, key), key)`` and cut
the ranking at given ranks".  Sorting all keys into one partition would not
scale, so the cut points are found with a distributed selection:

1. count distinct keys per bucket of the top ``bucket_bits`` bits of the
   hash (a fixed-size table of at most ``2**bucket_bits`` rows);
2. prefix-sum those counts on the driver to find the bucket and offset of
   each wanted rank;
3. rank the keys of those few buckets only, and read the key at each rank.

Each cut point is a single ``(hash, key)`` pair.  Membership then is a
comparison against the cut points, a column expression evaluated where the
rows are: splitting a table never shuffles or joins it, and the result does
not depend on row order, duplicates or partitioning.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tabreg.functions.exprs import HASH_BITS, broadcast_if_small, hash_rank_key
from tabreg.spec import DEFAULT_SEED, HOLDOUT_SHARE_DENOMINATOR, N_FOLDS

Boundary = tuple[int, int]  # (hash, key) of the last key at or before a rank


def keys_at_ranks(keys: DataFrame, key: str, purpose: str, ranks, seed: int = DEFAULT_SEED,
                  bucket_bits: int = 16) -> tuple[int, list[Boundary | None]]:
    """Count the distinct keys and return the ``(hash, key)`` at each 1-based rank.

    ``ranks`` is a list, or a function of the key count giving the list.
    Rank 0 (or below) has no key and gives ``None``.  Ranks above the key
    count raise.
    """
    shift = HASH_BITS - bucket_bits
    ks = keys.select(F.col(key).alias("k")).where(F.col("k").isNotNull())
    ks = ks.select("k", hash_rank_key("k", purpose, seed).alias("h"))
    ks = ks.withColumn("b", F.shiftrightunsigned("h", shift))
    counts = {r["b"]: r["n"] for r in ks.groupBy("b").agg(F.count_distinct("k").alias("n")).collect()}
    order = sorted(counts)
    total = sum(counts.values())
    if callable(ranks):
        ranks = ranks(total)
    wanted: dict[int, tuple[int, int]] = {}
    before = 0
    targets = sorted({r for r in ranks if r > 0})
    for r in targets:
        if r > total:
            raise ValueError(f"rank {r} is above the {total} distinct keys")
    it = iter(targets)
    nxt = next(it, None)
    for b in order:
        while nxt is not None and nxt <= before + counts[b]:
            wanted[nxt] = (b, nxt - before)
            nxt = next(it, None)
        before += counts[b]
    found: dict[tuple[int, int], Boundary] = {}
    if wanted:
        buckets = sorted({b for b, _ in wanted.values()})
        local = (ks.where(F.col("b").isin(buckets)).select("b", "h", "k").distinct()
                 .withColumn("r", F.row_number().over(Window.partitionBy("b").orderBy("h", "k"))))
        hit = F.lit(False)
        for b, o in set(wanted.values()):
            hit = hit | ((F.col("b") == b) & (F.col("r") == o))
        picked = local.where(hit).collect()
        found = {(row["b"], row["r"]): (row["h"], row["k"]) for row in picked}
    return total, [found[wanted[r]] if r > 0 else None for r in ranks]


def after(h: Column, k: Column, boundary: Boundary | None) -> Column:
    """True when ``(h, k)`` sorts after the boundary (always, for no boundary)."""
    if boundary is None:
        return F.lit(True)
    bh, bk = boundary
    return (h > F.lit(bh)) | ((h == F.lit(bh)) & (k > F.lit(bk)))


def holdout_size(n: int) -> int:
    """ceil(0.2 * n) in integer arithmetic."""
    return -(-n // HOLDOUT_SHARE_DENOMINATOR)


def fold_ends(n: int, n_folds: int = N_FOLDS) -> list[int]:
    """Last rank of each fold: the first n mod k folds hold one key more."""
    q, m = divmod(n, n_folds)
    ends, acc = [], 0
    for f in range(1, n_folds + 1):
        acc += q + (1 if f <= m else 0)
        ends.append(acc)
    return ends


@dataclass
class HoldoutSplit:
    """The first ceil(n/5) distinct keys by ``H('holdout', key)`` are held out."""

    key: str
    seed: int
    n_keys: int
    n_holdout: int
    boundary: Boundary | None

    @classmethod
    def fit(cls, table: DataFrame, key: str = "Id", seed: int = DEFAULT_SEED) -> "HoldoutSplit":
        n, (b,) = keys_at_ranks(table, key, "holdout", lambda n: [holdout_size(n)], seed)
        return cls(key, seed, n, holdout_size(n), b)

    def is_holdout(self, key: Column | str | None = None) -> Column:
        k = F.col(key or self.key) if not isinstance(key, Column) else key
        if self.boundary is None:
            return F.lit(False)
        return ~after(hash_rank_key(k, "holdout", self.seed), k, self.boundary)

    def dev(self, df: DataFrame) -> DataFrame:
        """Rows whose key is not held out (a filter, no join)."""
        return df.where(~self.is_holdout())

    def holdout(self, df: DataFrame) -> DataFrame:
        return df.where(self.is_holdout())


@dataclass
class FoldAssignment:
    """Shuffled k-fold over a key set: block i of the hash ranking is fold i."""

    key: str
    seed: int
    n_keys: int
    boundaries: list[Boundary | None]
    purpose: str = "fold"

    @classmethod
    def fit(cls, keys: DataFrame, key: str = "Id", seed: int = DEFAULT_SEED,
            n_folds: int = N_FOLDS, purpose: str = "fold") -> "FoldAssignment":
        n, bounds = keys_at_ranks(keys, key, purpose, lambda n: fold_ends(n, n_folds)[:-1], seed)
        return cls(key, seed, n, bounds, purpose)

    def fold(self, key: Column | str | None = None) -> Column:
        k = F.col(key or self.key) if not isinstance(key, Column) else key
        h = hash_rank_key(k, self.purpose, self.seed)
        expr = F.lit(1)
        for b in self.boundaries:
            expr = expr + after(h, k, b).cast("int")
        return expr.cast("int")


class WorkflowSplit:
    """Holdout, then flagged-sale exclusion from the development keys, then folds.

    ``flags`` is a table of flagged keys (any extra columns are ignored).
    Held-out keys are never removed; flags that match no key are reported.
    """

    def __init__(self, table: DataFrame, flags: DataFrame | None = None, key: str = "Id",
                 seed: int = DEFAULT_SEED, n_folds: int = N_FOLDS, fold_seed: int | None = None):
        self.key = key
        self.table = table
        self.seed = seed
        self.n_folds = n_folds
        self.fold_seed = seed if fold_seed is None else fold_seed
        self.holdout_split = HoldoutSplit.fit(table, key, seed)
        if flags is None:
            flags = table.sparkSession.createDataFrame([], f"{key} bigint")
        self.flag_keys = flags.select(key).where(F.col(key).isNotNull()).distinct()

    @cached_property
    def _small_flags(self) -> DataFrame:
        return broadcast_if_small(self.flag_keys)

    @cached_property
    def fold_keys(self) -> DataFrame:
        """Distinct-able development keys left after removing flagged ones."""
        dev_keys = self.holdout_split.dev(self.table.select(self.key).where(F.col(self.key).isNotNull()))
        return dev_keys.join(self._small_flags, self.key, "left_anti")

    @cached_property
    def folds(self) -> FoldAssignment:
        return FoldAssignment.fit(self.fold_keys, self.key, self.fold_seed, self.n_folds)

    def with_fold_seed(self, fold_seed: int) -> "WorkflowSplit":
        """The same holdout and exclusion with folds drawn from another seed."""
        other = object.__new__(WorkflowSplit)
        other.__dict__.update({k: v for k, v in self.__dict__.items() if k not in ("folds",)})
        other.fold_seed = fold_seed
        return other

    def is_holdout(self, key: str | None = None) -> Column:
        return self.holdout_split.is_holdout(key or self.key)

    def dev_rows(self, df: DataFrame) -> DataFrame:
        """Development rows: every row whose key is not held out."""
        return self.holdout_split.dev(df)

    def cv_rows(self, df: DataFrame) -> DataFrame:
        """Development rows without flagged keys, with their ``fold`` column."""
        kept = self.dev_rows(df).join(self._small_flags, self.key, "left_anti")
        return kept.withColumn("fold", self.folds.fold(self.key))

    def holdout_table(self) -> DataFrame:
        ids = self.table.select(self.key).where(F.col(self.key).isNotNull()).distinct()
        return ids.select(self.key, self.is_holdout().alias("holdout"))

    def exclusion_table(self) -> DataFrame:
        """Each distinct flagged key: 'removed', 'in_holdout' or 'not_found'."""
        present = (self.table.select(self.key).join(self._small_flags, self.key, "left_semi")
                   .distinct().withColumn("_found", F.lit(True)))
        out = self.flag_keys.join(present, self.key, "left")
        status = (F.when(F.col("_found").isNull(), F.lit("not_found"))
                  .when(self.is_holdout(), F.lit("in_holdout"))
                  .otherwise(F.lit("removed")))
        return out.select(self.key, status.alias("status"))

    def fold_table(self) -> DataFrame:
        return self.fold_keys.distinct().select(self.key, self.folds.fold(self.key).alias("fold"))

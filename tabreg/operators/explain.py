"""Permutation importance of cross-validated linear models.

For each raw feature and repeat, the feature's values are shuffled among
the rows of each validation fold (before any preprocessing) and the
fold's own model rescores the rows; the importance is the rise in RMSE of
log price, per fold and pooled.

*Shuffling without a global sort.*  Each repeat splits every fold into
random blocks of about ``block_rows`` rows (by a seeded hash) and ranks the
rows of a block twice, by two different hashes.  The row with rank ``i``
under the first order gives its value to the row with rank ``i`` under
the second: a uniform random permutation within each block.  Blocks are
random subsets of the fold, so each row's donor is a random row of its
fold.  Rows are shuffled once, to their blocks, and paired there; pairs
pass on to the scoring without being stored.

*Scoring all features in one pass.*  A linear score is a sum of per-column
shares.  Shuffling feature ``f`` only changes the shares that read ``f``
(its own, and those of categories it guards), so the permuted score is the
base score minus those shares plus the same shares read with the donor's
``f``.  Each task adds up the squared errors of its pairs by feature and
repeat.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

from tabreg.operators.features import fill_structural_exprs, log1p_exprs
from tabreg.operators.linear import LinearModel
from tabreg.spec import DEFAULT_SEED


def donor_pairs(rows: DataFrame, columns: list[str], n_repeats: int, seed: int = DEFAULT_SEED,
                block_rows: int = 4096, fold: str = "fold", keep: list[str] | None = None) -> DataFrame:
    """Each row once per repeat, with ``d_<c>`` the values of its donor within the fold.

    ``keep`` limits the row's own columns; it holds ``fold`` and ``columns``.
    """
    keep = keep or rows.columns
    sizes = [r["n"] for r in rows.groupBy(fold).agg(F.count(F.lit(1)).alias("n")).collect()]
    n_blocks = max(1, min(sizes, default=1) // block_rows)
    drawn = lambda purpose: F.xxhash64(F.lit(seed), F.lit(purpose), F.col("repeat"), F.col("_rid"))
    rep = rows.select(*keep, F.xxhash64(*rows.columns).alias("_rid"), F.explode(F.sequence(F.lit(1), F.lit(n_repeats))).alias("repeat"))
    rep = rep.withColumns({"_block": F.pmod(drawn("block"), F.lit(n_blocks)), "_gives": drawn("donor"), "_takes": drawn("taker")})

    def pair(block: pa.Table) -> pa.Table:
        order = {name: np.lexsort((block["_rid"].to_numpy(), block[name].to_numpy())) for name in ("_gives", "_takes")}
        donor = np.empty(block.num_rows, int)
        donor[order["_takes"]] = order["_gives"]
        given = block.select(columns).take(pa.array(donor))
        return pa.table([*block.select([*keep, "repeat"]).columns, *given.columns], names=schema.names)

    schema = StructType([*(rows.schema[c] for c in keep), StructField("repeat", IntegerType()),
                         *(StructField(f"d_{c}", rows.schema[c].dataType) for c in columns)])
    return rep.groupBy(fold, "repeat", "_block").applyInArrow(pair, schema)


def columns_read(models: dict[int, LinearModel], features: list[str]) -> dict[str, list[str]]:
    """For each feature, the source columns whose share of a model's score changes with it."""
    live = set().union(*(m.nonzero_sources() for m in models.values()))
    return {f: sorted(live & set().union(*(m.inputs_of(f) for m in models.values()))) for f in features}


def permutation_errors(pairs: DataFrame, models: dict[int, LinearModel], features: list[str],
                       target_log: str = "_y", fold: str = "fold") -> DataFrame:
    """(fold, repeat, feature, sse, n) for every feature, plus feature '(baseline)'.

    ``pairs`` need the donor's values only of features that a model reads.
    """
    recipe = next(iter(models.values())).recipe
    live = sorted(set().union(*(m.nonzero_sources() for m in models.values())))
    moved = [(f, c) for f, changed in columns_read(models, features).items() for c in changed]

    def source(c: str, col=F.col) -> Column:
        raw = {**log1p_exprs([x for x in recipe.log1p if x == c], col), **fill_structural_exprs([r for r in recipe.rules if c in r.columns], col)}
        return raw.get(c, col(c)).cast("double" if c in recipe.numeric else "string")

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[tuple[int, int], np.ndarray] = {}
        for batch in batches:
            for k, model in models.items():
                part = batch.filter(pc.equal(batch["_fold"], k))
                if not part.num_rows:
                    continue
                own = {c: model.share(c, part[f"_own_{i}"]) for i, c in enumerate(live)}
                off = model.intercept + sum(own.values()) - part["_target"].to_numpy()
                change = {f: np.zeros(len(off)) for f in features}
                for i, (f, c) in enumerate(moved):
                    change[f] += model.share(c, part[f"_moved_{i}"]) - own[c]
                errors = np.array([off, *(off + change[f] for f in features)]) ** 2
                repeat = part["repeat"].to_numpy()
                for r in np.unique(repeat):
                    found = errors[:, repeat == r]
                    sums[k, r] = sums.get((k, r), 0.0) + np.append(found.sum(axis=1), found.shape[1])
        for (k, r), found in sums.items():
            n = len(features) + 1
            yield pa.record_batch([pa.array([k] * n, pa.int32()), pa.array([r] * n, pa.int32()), pa.array(["(baseline)", *features]), pa.array(found[:-1]),
                                   pa.array([int(found[-1])] * n)], names=["fold", "repeat", "feature", "sse", "n"])

    given = lambda f: lambda name: F.col(f"d_{f}" if name == f else name)
    read = pairs.select(F.col(fold).cast("int").alias("_fold"), "repeat", F.col(target_log).alias("_target"), *(source(c).alias(f"_own_{i}") for i, c in enumerate(live)),
                        *(source(c, given(f)).alias(f"_moved_{i}") for i, (f, c) in enumerate(moved)))
    found = read.mapInArrow(add_up, "fold int, repeat int, feature string, sse double, n long").withColumnRenamed("fold", fold)
    return found.groupBy(fold, "repeat", "feature").agg(F.sum("sse").alias("sse"), F.sum("n").alias("n"))


def importance_table(errors: DataFrame, fold: str = "fold") -> DataFrame:
    """RMSE rise per (feature, repeat, fold) and pooled over folds (fold null)."""
    base = errors.where(F.col("feature") == "(baseline)").select(fold, "repeat", F.col("sse").alias("b_sse"))
    perm = errors.where(F.col("feature") != "(baseline)")
    per_fold = (perm.join(base, [fold, "repeat"])
                .select("feature", "repeat", F.col(fold).cast("int").alias("fold"),
                        F.sqrt(F.col("b_sse") / F.col("n")).alias("baseline_rmse"),
                        F.sqrt(F.col("sse") / F.col("n")).alias("permuted_rmse")))
    pooled = (perm.join(base, [fold, "repeat"]).groupBy("feature", "repeat")
              .agg(F.sqrt(F.sum("b_sse") / F.sum("n")).alias("baseline_rmse"),
                   F.sqrt(F.sum("sse") / F.sum("n")).alias("permuted_rmse"))
              .select("feature", "repeat", F.lit(None).cast("int").alias("fold"), "baseline_rmse", "permuted_rmse"))
    both = per_fold.unionByName(pooled)
    return both.withColumn("importance", F.col("permuted_rmse") - F.col("baseline_rmse"))


def importance_summary(table: DataFrame) -> DataFrame:
    """Per feature over repeats of the pooled rise: mean, sample sd (0 for one repeat), min, max,
    positive share; and the share of folds whose mean rise over repeats is positive."""
    pooled = table.where(F.col("fold").isNull())
    rep = pooled.groupBy("feature").agg(
        F.avg("importance").alias("importance_mean"),
        F.when(F.count(F.lit(1)) > 1, F.stddev_samp("importance")).otherwise(F.lit(0.0)).alias("importance_std"),
        F.min("importance").alias("importance_min"), F.max("importance").alias("importance_max"),
        F.avg((F.col("importance") > 0).cast("double")).alias("positive_repeat_fraction"))
    folds = (table.where(F.col("fold").isNotNull()).groupBy("feature", "fold")
             .agg(F.avg("importance").alias("m"))
             .groupBy("feature").agg(F.avg((F.col("m") > 0).cast("double")).alias("positive_fold_fraction")))
    return rep.join(folds, "feature").orderBy(F.desc("importance_mean"), "feature")

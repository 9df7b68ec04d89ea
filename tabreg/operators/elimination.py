"""Backward elimination of raw features from a ridge regression, from one pass over the rows.

Spark sums the products of encoded columns for each fold and for the holdout. Taking a feature out removes its design
columns from these sums. The fit without it follows from the inverse of the fit with it, so that a step tries every
feature without fitting anew, and no step reads rows.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabreg.operators.features import fill_structural, fit_category_stats, fit_medians, log1p_columns, training_groups
from tabreg.operators.fold_sums import design_sources, fold_recipe, sum_products
from tabreg.spec import HOMES, LOG1P_COLUMNS, N_FOLDS, TableSpec

#: A removal must lower the error by at least this.
LEAST_GAIN = 1e-9


@dataclass(frozen=True)
class Step:
    """The state after a removal; step 0 has removed nothing."""

    step: int
    removed: str | None
    features: int
    cv_rmse: float
    holdout_rmse: float | None


class _FoldFit:
    """A ridge fit on one fold's training sums that features can be taken out of."""

    def __init__(self, train: np.ndarray, held_out: np.ndarray, recipe: np.ndarray, sources: np.ndarray, l2: float):
        self.recipe, self.sources, self.rows = recipe, sources, held_out[0, 0]
        gram = recipe.T @ train @ recipe
        self.means = gram[0, 1:] / gram[0, 0]
        centred = gram[1:, 1:] - np.outer(self.means, gram[0, 1:])
        self.gram, self.target, self.l2 = centred[:-1, :-1], centred[:-1, -1], l2
        # Errors don't change if every column is centred on its training mean, and then need no intercept.
        shift = np.eye(len(gram))
        shift[0, 1:] = -self.means
        own = (recipe @ shift)[:, 1:]
        self.errors = own.T @ held_out @ own
        self.kept = np.arange(len(self.target))
        self.refit()

    def refit(self) -> None:
        self.inverse = np.linalg.inv(self.gram[np.ix_(self.kept, self.kept)] + self.l2 * np.eye(len(self.kept)))
        self.weights = self.inverse @ self.target[self.kept]

    def rmse(self, weights: np.ndarray) -> float:
        error = np.append(-weights, 1.0)
        at = np.append(self.kept, len(self.target))
        return float(max(error @ self.errors[np.ix_(at, at)] @ error, 0.0) / self.rows) ** 0.5

    def rmse_without(self, source: int) -> float:
        out = np.flatnonzero(self.sources[self.kept] == source)
        if not len(out):
            return self.rmse(self.weights)
        weights = self.weights - self.inverse[:, out] @ np.linalg.solve(self.inverse[np.ix_(out, out)], self.weights[out])
        weights[out] = 0.0
        return self.rmse(weights)

    def remove(self, source: int) -> None:
        self.kept = self.kept[self.sources[self.kept] != source]
        self.refit()

    def error_vector(self) -> np.ndarray:
        """Target less prediction as a combination of encoded columns."""
        error = np.zeros(self.recipe.shape[1])
        error[1 + self.kept], error[-1] = -self.weights, 1.0
        error[0] = -(self.means @ error[1:])
        return self.recipe @ error


def eliminate(rows: DataFrame, holdout: DataFrame, l2: float, spec: TableSpec = HOMES, log1p=LOG1P_COLUMNS, n_folds: int = N_FOLDS) -> list[Step]:
    """Removes one feature at a time while the mean fold RMSE falls; ties go to the smaller name.

    ``rows`` carry ``_y`` = ln(target) and ``_fold``, ``holdout`` carries ``_y``. The holdout is scored by the mean of
    the fold models and decides nothing. No rows give no steps, an empty holdout a null error.
    """
    numeric, categorical = spec.numeric(rows), spec.categorical(rows)
    both = rows.select("_fold", "_y", *numeric, *categorical).unionByName(holdout.select(F.lit(0).alias("_fold"), "_y", *numeric, *categorical))
    prepared = fill_structural(log1p_columns(both, [c for c in log1p if c in both.columns])).select(
        "_y", F.col("_fold").cast("int").alias("_fold"), *[F.col(c).cast("double").alias(c) for c in numeric], *categorical)
    levels = next(iter(fit_category_stats(prepared, categorical)[1].values()), {c: [] for c in categorical})
    medians = fit_medians(training_groups(prepared.where("_fold > 0"), "_fold", n_folds, "_g").select("_g", *numeric), numeric, "_g")
    sums = sum_products(prepared.withColumn("_folds", F.array("_fold")), numeric, levels, n_folds)
    unseen = sums.pop(0, None)
    if len(sums) < 2:
        return []
    everything, names = sum(sums.values()), [*numeric, *categorical]
    fits = []
    for fold, held_out in sums.items():
        train = everything - held_out
        fits.append(_FoldFit(train, held_out, fold_recipe(train, medians.get(fold, {}), numeric, levels), design_sources(train, numeric, levels), l2))

    def state(step: int, removed: str | None, left: int) -> Step:
        holdout_rmse = None
        if unseen is not None:
            error = np.mean([f.error_vector() for f in fits], axis=0)
            holdout_rmse = float(max(error @ unseen @ error, 0.0) / unseen[0, 0]) ** 0.5
        return Step(step, removed, left, float(np.mean([f.rmse(f.weights) for f in fits])), holdout_rmse)

    left = set(range(len(names)))
    steps = [state(0, None, len(left))]
    while left:
        scores = {s: float(np.mean([f.rmse_without(s) for f in fits])) for s in left}
        best = min(left, key=lambda s: (scores[s], names[s]))
        if scores[best] > steps[-1].cv_rmse - LEAST_GAIN:
            break
        left.remove(best)
        for f in fits:
            f.remove(best)
        steps.append(state(len(steps), names[best], len(left)))
    return steps

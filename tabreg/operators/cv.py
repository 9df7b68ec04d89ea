"""Cross-validation of the linear learners, fold-mean scoring and linear explanations.

All folds are fitted together.  Statistics and products are summed once
per fold; those of a training set are all sums less those of the fold it
leaves out, so no row is copied to the k - 1 sets that hold it.
Out-of-fold scoring is a single pass: each row takes the prediction of
its own fold's model.  Reading and splitting rows again costs less than
keeping a wide table, so nothing is cached.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabreg.functions.exprs import drop_copies, valid_positive
from tabreg.operators.features import LinearRecipe, fit_linear_recipes
from tabreg.operators.fold_sums import fit_folds
from tabreg.operators.linear import LinearModel, Penalty, fit_by_group, map_designs, score_models
from tabreg.operators.metrics import append_errors
from tabreg.spec import LINEAR, LOG1P_COLUMNS, N_FOLDS, TableSpec


def training_rows(rows: DataFrame, spec: TableSpec = LINEAR) -> DataFrame:
    """Rows with a valid target, copies once, with ``_y`` = ln(target)."""
    return drop_copies(rows.where(valid_positive(spec.target)), spec.key).withColumn("_y", F.log(F.col(spec.target)))


def fit_linear(rows: DataFrame, penalties: list[Penalty], spec: TableSpec = LINEAR,
               log1p=LOG1P_COLUMNS) -> dict[Penalty, LinearModel]:
    """Fits the linear recipe and each penalty on all ``rows`` (which carry ``_y``)."""
    d = rows.withColumn("_g", F.lit(0))
    recipes = fit_linear_recipes(d, spec.numeric(rows), spec.categorical(rows), log1p, "_g")
    models = fit_by_group(d, recipes, penalties, "_g", "_y")
    return {pen: models[(0, pen)] for pen in penalties}


def by_fold(models: dict[int, LinearModel], fold: str = "fold") -> Column:
    """Each row's prediction from the model of its own fold."""
    expr = None
    for k, m in sorted(models.items()):
        e = m.predict_expr()
        expr = F.when(F.col(fold) == k, e) if expr is None else expr.when(F.col(fold) == k, e)
    return expr


def per_fold(rows: DataFrame, models: dict[int, LinearModel], keep: list[str], fold: str = "fold",
             name: str = "prediction_log") -> DataFrame:
    """Rows of each fold scored by that fold's model, in one pass; folds without a model are left out."""
    folds = sorted(models)
    known = F.array(*map(F.lit, folds))
    scored = score_models(rows.where(F.array_contains(known, F.col(fold).cast("int"))), [models[k] for k in folds], list(dict.fromkeys([*keep, fold])))
    own = F.get("predictions", F.array_position(known, F.col(fold).cast("int")).cast("int") - 1)
    return scored.select(*keep, own.alias(name))


def score_fold_mean(rows: DataFrame, models: dict[int, LinearModel], keep: list[str], name: str = "prediction_log") -> DataFrame:
    """``keep`` and the mean of the fold models' log predictions (no refit on all rows)."""
    scored = score_models(rows, [m for _, m in sorted(models.items())], keep)
    return scored.select(*keep, (F.aggregate("predictions", F.lit(0.0), lambda s, x: s + x) / F.lit(float(len(models)))).alias(name))


def fold_mean(models: dict[int, LinearModel]) -> Column:
    """The mean of ``score_fold_mean`` as an expression."""
    ms = [m.predict_expr() for _, m in sorted(models.items())]
    return sum(ms[1:], ms[0]) / F.lit(float(len(ms)))


@dataclass
class LinearCV:
    """Fold models per penalty and the rows they were scored on."""

    rows: DataFrame
    models: dict[Penalty, dict[int, LinearModel]]
    spec: TableSpec
    recipes: dict[int, LinearRecipe] = field(default_factory=dict)

    def oof(self, penalty: Penalty, keep: list[str] | None = None) -> DataFrame:
        """Out-of-fold rows with predictions and errors."""
        keep = keep or [self.spec.key, "fold", self.spec.target]
        d = per_fold(self.rows, self.models[penalty], keep)
        return append_errors(d, self.spec.target)


def cross_validate_linear(cv_rows: DataFrame, penalties: list[Penalty], spec: TableSpec = LINEAR,
                          log1p=LOG1P_COLUMNS, n_folds: int = N_FOLDS) -> LinearCV:
    """k-fold CV of the linear recipe with every penalty; ``cv_rows`` carry ``fold``."""
    base = training_rows(cv_rows, spec)
    models = fit_folds(base.withColumnRenamed("fold", "_fold"), "_fold", penalties, spec, log1p, n_folds)
    return LinearCV(base, models, spec, {k: m.recipe for k, m in models[penalties[0]].items()})


def fold_scores(oof: DataFrame, by: list[str] | None = None) -> DataFrame:
    """Rows, log RMSE, log MAE and largest absolute log error per fold."""
    by = by or []
    return oof.groupBy(*by, "fold").agg(
        F.count(F.lit(1)).cast("bigint").alias("rows"),
        F.sqrt(F.avg(F.col("error_log") ** 2)).alias("rmse_log"),
        F.avg("abs_error_log").alias("mae_log"),
        F.max("abs_error_log").alias("max_abs_error_log"))


def cv_score_summary(oof: DataFrame, by: list[str] | None = None) -> DataFrame:
    """Mean and population sd of fold RMSE, pooled RMSE and fold count."""
    by = by or []
    per = fold_scores(oof, by)
    pooled = oof.groupBy(*by).agg(F.sqrt(F.avg(F.col("error_log") ** 2)).alias("pooled_rmse"))
    summ = per.groupBy(*by).agg(F.avg("rmse_log").alias("cv_rmse_mean"),
                                F.stddev_pop("rmse_log").alias("cv_rmse_std"),
                                F.count(F.lit(1)).cast("int").alias("models"))
    return summ.join(pooled, by) if by else summ.crossJoin(pooled)


def coefficient_table(models: dict[int, LinearModel]) -> list[tuple]:
    """(fold, encoded, source, level, coefficient) rows, intercepts as '(intercept)'."""
    rows = []
    for k, m in sorted(models.items()):
        rows.append((k, "(intercept)", "(intercept)", None, m.intercept))
        rows += [(k, enc, src, lvl, w) for enc, src, lvl, w in m.coefficients()]
    return rows


def _base_value(model: LinearModel) -> float:
    """The prediction at the training means."""
    return float(model.intercept + model.weights @ _means(model))


def _means(model: LinearModel) -> np.ndarray:
    return np.zeros(len(model.weights)) if model.design_means is None else model.design_means


def linear_attributions(rows: DataFrame, models: dict[int, LinearModel], key: str = "Id",
                        fold: str = "fold") -> DataFrame:
    """Out-of-fold attributions w_j * (x_j - training mean of x_j) per encoded column.

    Each row is explained by its own fold's model; a column the fold's
    design lacks contributes 0 and is emitted as 0.  The base value is the
    fold model's prediction at the training means.
    """
    names = sorted({enc for m in models.values() for enc, _, _, _ in m.coefficients()})
    place = {k: np.searchsorted(names, [enc for enc, _, _, _ in m.coefficients()]).astype(int) for k, m in models.items()}

    def explain(k: int, x: np.ndarray) -> list[np.ndarray]:
        values, shap = np.ma.masked_all((len(x), len(names))), np.zeros((len(x), len(names)))
        values[:, place[k]], shap[:, place[k]] = x, models[k].weights * (x - _means(models[k]))
        return [np.full((len(x), 1), _base_value(models[k])), values, shap]

    found = map_designs(rows, {k: m.recipe for k, m in models.items()}, [key, fold], fold, explain, ["base", "value", "shap"])
    features = F.array(*map(F.lit, names)).alias("feature")
    return found.select(key, fold, F.get("base", F.lit(0)).alias("base_value"), F.inline(F.arrays_zip(features, "value", "shap")))


def source_attributions(rows: DataFrame, models: dict[int, LinearModel], keys: list[str],
                        fold: str = "fold") -> DataFrame:
    """Signed attributions summed to their source column, with the row's value of that column.

    The sums are taken inside each row, so two sales under one key stay
    apart and every row's base and attributions add up to its prediction.
    """
    sources = sorted({src for m in models.values() for _, src, _, _ in m.coefficients()})
    member = {k: np.array([[src == s for s in sources] for _, src, _, _ in m.coefficients()], float).reshape(-1, len(sources)) for k, m in models.items()}

    def explain(k: int, x: np.ndarray) -> list[np.ndarray]:
        return [np.full((len(x), 1), _base_value(models[k])), (models[k].weights * (x - _means(models[k]))) @ member[k]]

    found = map_designs(rows, {k: m.recipe for k, m in models.items()}, list(dict.fromkeys([*keys, fold, *sources])), fold, explain, ["_base", "_shap"])
    parts = F.arrays_zip(F.array(*map(F.lit, sources)).alias("source"), F.array(*[F.col(s).cast("string") for s in sources]).alias("value"), F.col("_shap").alias("shap"))
    return found.select(*keys, fold, F.get("_base", F.lit(0)).alias("base_value"), F.inline(parts))

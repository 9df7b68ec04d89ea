"""Linear modelling jobs: single fits, cross-validation, scoring, explanations and tuning.

Training rows are development sales whose Id is not flagged, with a
valid SalePrice; identical rows count once; the target is ln(SalePrice).
The linear recipe drops the key, the target and 18 weak or redundant
columns.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tabreg.functions.exprs import broadcast_if_small, valid_positive
from tabreg.operators import cv as cvx
from tabreg.operators.elimination import eliminate
from tabreg.operators.features import fill_structural, fit_linear_recipes
from tabreg.operators.fold_sums import FoldScore, TrainingSums, score_penalties, score_without
from tabreg.operators.linear import LinearModel, Penalty, fit_by_group, map_designs
from tabreg.operators.metrics import append_errors, regression_metrics
from tabreg.operators.tree_shap import tree_attributions
from tabreg.plans.context import Workflow
from tabreg.spec import (HOMES, ELASTIC_NET_ALPHA, ELASTIC_NET_L1_RATIO, LASSO_ALPHA, LINEAR, LOG1P_COLUMNS, N_FOLDS, RIDGE_ALPHA)

LASSO = Penalty.lasso(LASSO_ALPHA)


def _training(wf: Workflow) -> DataFrame:
    return cvx.training_rows(wf.cv_rows().drop("fold"))


def _single_fit(spark: SparkSession, data_dir: str, penalty: Penalty) -> DataFrame:
    rows = _training(Workflow(spark, data_dir))
    model = cvx.fit_linear(rows, [penalty])[penalty]
    if not model.converged:
        raise RuntimeError(f"the fit with {penalty} did not converge")
    return rows.select("Id", "SalePrice", model.predict_expr().alias("fitted_log"))


def fit_ols(spark: SparkSession, data_dir: str) -> DataFrame:
    """Least-squares fitted log prices of the training rows (minimum-norm if rank-deficient)."""
    return _single_fit(spark, data_dir, Penalty.ols())


def fit_ridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ridge (alpha 15, free intercept) fitted log prices."""
    return _single_fit(spark, data_dir, Penalty.ridge(RIDGE_ALPHA))


def fit_lasso(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lasso (alpha 0.000225) fitted log prices."""
    return _single_fit(spark, data_dir, LASSO)


def fit_elastic_net(spark: SparkSession, data_dir: str) -> DataFrame:
    """Elastic-net (alpha 0.0004, l1 ratio 0.9) fitted log prices."""
    return _single_fit(spark, data_dir, Penalty.elastic_net(ELASTIC_NET_ALPHA, ELASTIC_NET_L1_RATIO))


def lasso_cv(spark: SparkSession, data_dir: str, penalties=(LASSO,)) -> cvx.LinearCV:
    return cvx.cross_validate_linear(Workflow(spark, data_dir).cv_rows(), list(penalties))


def cross_validate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Out-of-fold rows of a five-fold lasso: each sale predicted by the model that did not see it."""
    return lasso_cv(spark, data_dir).oof(LASSO)


def lasso_fold_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five-fold out-of-fold error of the lasso on log price, one row per fold."""
    return cvx.fold_scores(lasso_cv(spark, data_dir).oof(LASSO)).orderBy("fold")


def linear_design(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each training row with the design vector its own fold's recipe gives it."""
    res = lasso_cv(spark, data_dir)
    return map_designs(res.rows, res.recipes, ["Id", "fold"], "fold", lambda fold, design: [design], ["design"])


def predict_fold_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listings scored by the mean of the five fold lassos' log predictions."""
    wf = Workflow(spark, data_dir)
    models = lasso_cv(spark, data_dir).models[LASSO]
    return cvx.score_fold_mean(wf.listings, models, ["Id"]).withColumn("prediction_price", F.exp("prediction_log"))


def score_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Price of every listing from the fold-mean lasso: Id and SalePrice.

    A non-finite or non-positive price fails the job instead of being written.
    """
    pred = predict_fold_mean(spark, data_dir)
    price = F.col("prediction_price")
    guarded = F.when(valid_positive(price), price).otherwise(F.raise_error(F.lit("invalid predicted price")))
    return pred.select("Id", guarded.alias("SalePrice"))


def evaluate_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Holdout sales scored by the fold-mean lasso (never trained on), with errors."""
    wf = Workflow(spark, data_dir)
    models = lasso_cv(spark, data_dir).models[LASSO]
    ho = cvx.training_rows(wf.split.holdout_split.holdout(wf.homes))
    return append_errors(cvx.score_fold_mean(ho, models, ["Id", "SalePrice"]))


def holdout_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log and price metrics of the holdout scored by the fold-mean lasso."""
    return regression_metrics(evaluate_holdout(spark, data_dir))


def coefficients(spark: SparkSession, models: dict[int, LinearModel]) -> DataFrame:
    """Every fold model's coefficients, one a row."""
    return spark.createDataFrame(cvx.coefficient_table(models),
                                 "fold int, feature string, source string, level string, coefficient double")


def coefficient_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per lasso coefficient, intercept included, over the folds that have it: mean, spread, range and ranks.

    Ranks order a fold's coefficients by size, 1 being the largest; the intercept has none.
    """
    c = coefficients(spark, lasso_cv(spark, data_dir).models[LASSO])
    size = F.when(F.col("feature") != "(intercept)", F.abs("coefficient"))
    by_size = Window.partitionBy("fold").orderBy(F.desc_nulls_last(size), "feature")
    c = c.withColumn("rank", F.when(size.isNotNull(), F.row_number().over(by_size)))
    return c.groupBy("feature").agg(
        F.avg("coefficient").alias("mean_coefficient"), F.avg(F.abs("coefficient")).alias("mean_abs_coefficient"),
        F.stddev_pop("coefficient").alias("std_coefficient"), F.min("coefficient").alias("min_coefficient"),
        F.max("coefficient").alias("max_coefficient"), F.count(F.lit(1)).cast("int").alias("fold_count"),
        F.count_if(F.col("coefficient") != 0).cast("int").alias("nonzero_folds"),
        F.min("rank").alias("best_rank"), F.max("rank").alias("worst_rank"))


def stability(coefficients: DataFrame) -> DataFrame:
    """Per encoded and source feature: folds that have it, folds with a non-zero weight, rate and status.

    A feature is stable if every fold that has it selects it.
    """
    c = coefficients.where(F.col("feature") != "(intercept)")
    enc = c.groupBy(F.lit("encoded").alias("level"), "feature").agg(
        F.count(F.lit(1)).alias("present"), F.count_if(F.col("coefficient") != 0).alias("nonzero"))
    per_src = c.groupBy("source", "fold").agg(F.bool_or(F.col("coefficient") != 0).alias("nz"))
    src = per_src.groupBy(F.lit("source").alias("level"), F.col("source").alias("feature")).agg(
        F.count(F.lit(1)).alias("present"), F.count_if("nz").alias("nonzero"))
    status = (F.when(F.col("nonzero") == 0, F.lit("always_zero"))
              .when(F.col("nonzero") == F.col("present"), F.lit("stable")).otherwise(F.lit("unstable")))
    return enc.unionByName(src).select(
        "level", "feature", F.col("present").cast("int").alias("folds_present"),
        F.col("nonzero").cast("int").alias("folds_nonzero"),
        (F.col("nonzero") / F.col("present")).alias("nonzero_rate"), status.alias("status"))


def selection_stability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which features the fold lassos select, and how steadily."""
    return stability(coefficients(spark, lasso_cv(spark, data_dir).models[LASSO]))


def linear_shap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Out-of-fold lasso attributions per encoded column (0 where a fold lacks it)."""
    res = lasso_cv(spark, data_dir)
    return cvx.linear_attributions(res.rows, res.models[LASSO])


def shap_by_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attributions of each sale summed (signed) to their source columns; row totals are kept."""
    res = lasso_cv(spark, data_dir)
    return cvx.source_attributions(res.rows, res.models[LASSO], ["Id", "SalePrice"])


def _ranked(attributions: DataFrame) -> DataFrame:
    """Source features by mean absolute attribution; there are as many rows as features."""
    ranked = attributions.groupBy(F.col("source").alias("feature")).agg(F.avg(F.abs("shap")).alias("mean_abs_shap"))
    return ranked.withColumn("rank", F.row_number().over(Window.orderBy(F.desc("mean_abs_shap"), "feature")))


def shap_importance(spark: SparkSession, data_dir: str, top: int = 20) -> DataFrame:
    """The top features by mean absolute attribution, with each sale's value and attribution as points."""
    points = shap_by_source(spark, data_dir)
    best = _ranked(points).where(F.col("rank") <= top)
    return (points.withColumnRenamed("source", "feature").join(best, "feature")
            .select("rank", "feature", "mean_abs_shap", "Id", "SalePrice", "value", "shap"))


def shap_ranking(res: cvx.LinearCV) -> DataFrame:
    """Every source feature by mean absolute attribution."""
    return _ranked(cvx.source_attributions(res.rows, res.models[LASSO], ["Id", "SalePrice"])).select("rank", "feature", "mean_abs_shap")


def tree_shap(spark: SparkSession, data_dir: str) -> DataFrame:
    """SHAP value of every fold sale and feature under the saved boosted trees of its fold."""
    wf = Workflow(spark, data_dir)
    trees = wf.table("boosted_trees").dropDuplicates(["tree_id"]).collect()
    rows = fill_structural(wf.cv_rows())
    rows = rows.fillna("Unknown", HOMES.categorical(rows.drop("fold")))
    return tree_attributions(rows, trees, HOMES.features(rows.drop("fold")), ["Id", "SalePrice"])


SWEEP_ALPHAS = (0.0001, 0.00015, 0.000225, 0.0003, 0.0005, 0.001)


def sweep_penalty(spark: SparkSession, data_dir: str, alphas=SWEEP_ALPHAS) -> DataFrame:
    """Lasso CV for each alpha on the same folds and designs: fold RMSE mean and sd, pooled RMSE, non-zeros."""
    penalties = {Penalty.lasso(a): a for a in alphas}
    rows = cvx.training_rows(Workflow(spark, data_dir).cv_rows()).withColumnRenamed("fold", "_fold")
    scores = score_penalties(rows, [F.col("_fold")], list(penalties), strict=False)
    table = []
    for penalty, alpha in penalties.items():
        own = [s for s in scores if s.penalty == penalty]
        if own:
            table.append((alpha, *_cv_summary(own), float(np.mean([s.nonzero for s in own])), sum(not s.converged for s in own)))
    return spark.createDataFrame(table, f"alpha double, {CV_SUMMARY}, mean_nonzero double, unconverged int").orderBy("cv_rmse_mean")


CV_SUMMARY = "cv_rmse_mean double, cv_rmse_std double, models int, pooled_rmse double"


def _cv_summary(scores: list[FoldScore]) -> tuple[float, float, int, float]:
    """Mean and population sd of the fold RMSE, fold count and pooled RMSE."""
    rmse = [(max(s.squared_error, 0.0) / s.rows) ** 0.5 for s in scores]
    pooled = max(sum(s.squared_error for s in scores), 0.0) / sum(s.rows for s in scores)
    return float(np.mean(rmse)), float(np.std(rmse)), len(scores), pooled ** 0.5


def ablation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lasso CV and holdout RMSE of the baseline against variants on fixed folds.

    Variants drop a feature group (garage, basement, porch areas) or keep
    the flagged outliers in training. Those that drop features share their sums
    with the baseline.
    """
    wf = Workflow(spark, data_dir)
    groups = {
        "baseline": (),
        "no_garage": ("GarageType", "GarageFinish", "GarageCond", "GarageCars", "GarageArea"),
        "no_basement": ("BsmtQual", "BsmtCond", "BsmtExposure", "BsmtFinType1", "BsmtFinType2", "BsmtFinSF1",
                        "BsmtFinSF2", "TotalBsmtSF", "BsmtFullBath", "BsmtHalfBath"),
        "no_porch": ("WoodDeckSF", "OpenPorchSF", "EnclosedPorch", "ThreeSsnPorch", "ScreenPorch"),
    }
    fold = F.when(wf.split.is_holdout(), F.lit(0)).otherwise(wf.split.folds.fold("Id"))
    rows = wf.homes.where(F.col("Id").isNotNull()).withColumn("_fold", fold)
    flagged = broadcast_if_small(wf.flags.select(F.col("Id").alias("_flagged")).distinct())

    def sums(rows: DataFrame) -> TrainingSums:
        return TrainingSums.fit(cvx.training_rows(rows), [F.col("_fold")], LINEAR, LOG1P_COLUMNS, N_FOLDS)

    unflagged = sums(rows.join(flagged, (F.col("Id") == F.col("_flagged")) & (F.col("_fold") > 0), "left_anti"))
    with_flagged = sums(rows)
    table = []
    for name, found, left_out in [*((name, unflagged, drop) for name, drop in groups.items()), ("keep_outliers", with_flagged, ())]:
        scores, holdout_rmse = score_without(found, LASSO, left_out)
        if scores:
            mean, sd, models, pooled = _cv_summary(scores)
            table.append((name, mean, sd, pooled, holdout_rmse, models))
    return spark.createDataFrame(table, "variant string, cv_rmse_mean double, cv_rmse_std double, pooled_rmse double, holdout_rmse double, models int")


def eliminate_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Features that a ridge regression can do without, in the order of their removal, with both errors after each step."""
    wf = Workflow(spark, data_dir)
    rows = cvx.training_rows(wf.cv_rows()).withColumnRenamed("fold", "_fold").persist()
    holdout = cvx.training_rows(wf.split.holdout_split.holdout(wf.homes))
    steps = eliminate(rows, holdout, RIDGE_ALPHA)
    rows.unpersist()
    return spark.createDataFrame([(s.step, s.removed, s.features, s.cv_rmse, s.holdout_rmse) for s in steps],
                                 "step int, removed string, features int, cv_rmse double, holdout_rmse double")


PERMUTATION_REPEATS = 5


def _permutation_table(spark: SparkSession, data_dir: str, n_repeats: int = PERMUTATION_REPEATS) -> DataFrame:
    from tabreg.operators import explain
    res = lasso_cv(spark, data_dir)
    features = HOMES.features(res.rows.drop("fold"))
    read = explain.columns_read(res.models[LASSO], features)
    shuffled = [f for f in features if read[f]]
    needed = dict.fromkeys(["fold", "_y", *shuffled, *(c for f in shuffled for c in read[f])])
    pairs = explain.donor_pairs(res.rows, shuffled, n_repeats, keep=list(needed))
    # The error table has one row per (fold, repeat, feature); it is read four times below.
    errors = explain.permutation_errors(pairs, res.models[LASSO], features).persist()
    errors.count()
    return explain.importance_table(errors)


def permutation_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """RMSE rise of the fold lassos when one raw feature is shuffled within its validation fold.

    One row per (feature, repeat, fold) and a pooled row per (feature, repeat) with fold null.
    """
    return _permutation_table(spark, data_dir)


def permutation_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Permutation importance per feature: mean, sample sd, min, max and positive shares."""
    from tabreg.operators import explain
    return explain.importance_summary(_permutation_table(spark, data_dir))


def yearly_lassos(rows: DataFrame, flags: DataFrame) -> dict[int, LinearModel]:
    """For each sale year but the first, a lasso of all unflagged earlier sales; ``rows`` carry ``_y``.

    A row is copied to every later year's training set, so that one pass gives the statistics of all years.
    """
    years = sorted(int(r[0]) for r in rows.select("YrSold").distinct().collect())[1:]
    if not years:
        return {}
    later = F.filter(F.array(*map(F.lit, years)), lambda year: year > F.col("YrSold"))
    flagged = broadcast_if_small(flags.select("Id").distinct())
    train = rows.join(flagged, "Id", "left_anti").select(*rows.columns, F.explode(later).alias("_year")).persist()
    features = rows.drop("_y")
    recipes = fit_linear_recipes(train, LINEAR.numeric(features), LINEAR.categorical(features), LOG1P_COLUMNS, "_year")
    models = fit_by_group(train, recipes, [LASSO], "_year", "_y")
    train.unpersist()
    return {year: model for (year, _), model in models.items()}


def backtest_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Errors of the lasso on each year's sales when it only knows earlier years, and the drift of mean log prices."""
    wf = Workflow(spark, data_dir)
    rows = cvx.training_rows(wf.homes).persist()
    models = yearly_lassos(rows, wf.flags)
    scored = cvx.per_fold(rows, models, ["YrSold", "_y"], "YrSold")
    error = F.col("prediction_log") - F.col("_y")
    tests = scored.groupBy(F.col("YrSold").cast("int").alias("sale_year")).agg(
        F.count("*").alias("test_rows"), F.sqrt(F.avg(error ** 2)).alias("rmse_log"), F.avg(F.abs(error)).alias("mae_log"),
        F.avg("_y").alias("mean_actual_log"), F.avg("prediction_log").alias("mean_prediction_log"))
    flagged = broadcast_if_small(wf.flags.select("Id").distinct())
    by_year = rows.join(flagged, "Id", "left_anti").groupBy(F.col("YrSold").cast("int").alias("year")).count()
    trained = tests.join(by_year, F.col("year") < F.col("sale_year")).groupBy("sale_year").agg(F.sum("count").alias("train_rows"))
    return tests.join(trained, "sale_year").select("sale_year", "train_rows", "test_rows", "rmse_log", "mae_log", "mean_actual_log", "mean_prediction_log")

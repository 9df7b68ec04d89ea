"""Errors taken from summed products equal those of rows scored one by one."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from tabreg.operators import cv
from tabreg.operators.features import LinearRecipe, fit_linear_recipes, training_groups
from tabreg.operators.fold_sums import TrainingSums, fit_folds, score_penalties, score_without
from tabreg.operators.linear import LinearModel, Penalty, fit_by_group
from tabreg.functions.exprs import drop_copies
from tabreg.plans.context import Workflow
from tabreg.spec import TableSpec


def test_errors_equal_row_by_row_scores(spark, sf0001):
    penalties = [Penalty.elastic_net(0.001, 0.5)]
    rows = Workflow(spark, sf0001).cv_rows()
    plain = cv.cross_validate_linear(rows, penalties)
    found = score_penalties(cv.training_rows(rows).withColumnRenamed("fold", "_fold"), [F.col("_fold"), (F.col("_fold") % 5 + 1).cast("int")], penalties)
    assert len(found) == 2 * 5 * len(penalties)
    for penalty in penalties:
        expected = {r["fold"]: r for r in cv.fold_scores(plain.oof(penalty)).collect()}
        for s in (s for s in found if s.penalty == penalty):
            fold = s.fold if s.assignment == 0 else (s.fold - 2) % 5 + 1
            assert s.rows == expected[fold]["rows"]
            assert (s.squared_error / s.rows) ** 0.5 == pytest.approx(expected[fold]["rmse_log"], rel=1e-7)
            assert s.nonzero == (plain.models[penalty][fold].weights != 0).sum()


def test_fold_models_equal_fits_on_copied_rows(spark):
    rng = np.random.default_rng(4)
    # Level z stands in one fold only, c is null throughout, and a has gaps.
    rows = [(i % 4 + 1, float(rng.normal(12, 0.3)), None if i % 7 == 0 else float(rng.integers(0, 9)), float(rng.integers(100, 900)),
             "z" if i % 40 == 1 else None if i % 11 == 0 else "uvw"[i % 3], None) for i in range(400)]
    rows = spark.createDataFrame(rows, "_fold int, _y double, a double, b double, d string, c string")
    ridge = Penalty.ridge(2.0)
    found = fit_folds(rows, "_fold", [ridge], TableSpec(), ["b"], 4)[ridge]
    copied = training_groups(rows, "_fold", 4, "_g")
    recipes = fit_linear_recipes(copied, ["a", "b"], ["d", "c"], ["b"], "_g")
    expected = fit_by_group(copied, recipes, [ridge], "_g", "_y")
    assert sorted(found) == sorted(recipes) == [1, 2, 3, 4]
    for k, model in found.items():
        recipe = model.recipe
        assert (recipe.slots, recipe.modes, recipe.vocab, recipe.medians) == (recipes[k].slots, recipes[k].modes, recipes[k].vocab, recipes[k].medians)
        assert np.allclose([recipe.moments[c] for c in "ab"], [recipes[k].moments[c] for c in "ab"], rtol=1e-10)
        assert np.allclose(model.weights, expected[k, ridge].weights, atol=1e-9) and model.intercept == pytest.approx(expected[k, ridge].intercept)


def test_batches_score_like_the_expression_in_a_short_plan(spark):
    recipe = lambda shift: LinearRecipe(["LotArea", "YrSold"], ["Street", "GarageType"], ["LotArea"], {"LotArea": 8.0 + shift, "YrSold": 2008.0},
                                        {"LotArea": (9.0, 0.5), "YrSold": (2008.0, 1.0)}, {"Street": "Pave", "GarageType": "Attchd"}, {"Street": ["Grvl", "Pave"], "GarageType": ["Attchd", "Detchd", "No Garage"]}, rules=())
    models = {k: LinearModel(recipe(k), 12.0 + k, np.array([0.3, 0.0, 0.2 * k, -0.1, 0.05])) for k in (1, 2, 4)}
    table = [(1, 1, 8000.0, 2006, "Pave", "Detchd", 0.0), (2, 2, None, 2007, None, None, 0.0), (3, 4, 90.0, None, "new", None, 200.0), (4, 3, 70.0, 2008, "Grvl", "Attchd", 1.0), (4, 1, 70.0, 2008, "Grvl", "Attchd", 1.0)]
    rows = spark.createDataFrame(table, "Id long, fold int, LotArea double, YrSold int, Street string, GarageType string, GarageArea double")
    scored = cv.score_fold_mean(rows, models, ["Id", "fold"])
    expected = rows.select("Id", "fold", cv.fold_mean(models)).collect()
    assert np.allclose(sorted(map(tuple, scored.collect())), sorted(map(tuple, expected)))
    own = rows.where("fold != 3").select("Id", cv.by_fold(models)).collect()
    assert np.allclose(sorted(map(tuple, cv.per_fold(rows, models, ["Id"]).collect())), sorted(map(tuple, own)))
    priced = scored.withColumn("price", F.exp("prediction_log")).where("price > 0 and price < 1e9")
    assert priced._jdf.queryExecution().optimizedPlan().toString().count("Detchd") == 0


def test_variants_and_holdout_are_scored_from_the_sums(spark):
    rng = np.random.default_rng(5)
    # Level q stands in the holdout (fold 0) only.
    rows = [(i, i % 6, float(rng.normal(12, 0.3)), float(rng.integers(0, 9)), float(rng.integers(100, 900)), "q" if i % 60 == 0 else "uvw"[i % 7 % 3]) for i in range(600)]
    rows = spark.createDataFrame(rows, "Id long, fold int, _y double, a double, b double, d string").withColumn("SalePrice", F.exp("_y"))
    spec, lasso = TableSpec(exclude=("fold",)), Penalty.lasso(0.001)
    sums = TrainingSums.fit(rows, [F.col("fold")], spec, ["b"], 5)
    for left_out in ((), ("a", "d")):
        found, holdout_rmse = score_without(sums, lasso, left_out)
        plain = cv.cross_validate_linear(rows.where("fold > 0").drop("_y"), [lasso], spec.without(left_out), ["b"])
        expected = {r["fold"]: r["rmse_log"] for r in cv.fold_scores(plain.oof(lasso)).collect()}
        assert {s.fold: (s.squared_error / s.rows) ** 0.5 for s in found} == pytest.approx(expected, rel=1e-7)
        unseen = cv.score_fold_mean(rows.where("fold = 0"), plain.models[lasso], ["_y"])
        assert holdout_rmse == pytest.approx(unseen.select(F.sqrt(F.avg((F.col("prediction_log") - F.col("_y")) ** 2))).first()[0], rel=1e-7)


def test_only_rows_with_repeated_keys_are_shuffled(spark):
    rows = [(i, "x") for i in range(50)] + [(3, "x"), (4, "y"), (None, "z"), (None, "z"), (None, None), (7, None), (7, None)]
    rows = spark.createDataFrame(rows, "Id long, v string")
    found = drop_copies(rows, "Id")
    assert sorted(map(str, found.collect())) == sorted(map(str, rows.distinct().collect()))
    assert "Aggregate" not in found._jdf.queryExecution().optimizedPlan().toString().split("InMemoryRelation")[0]

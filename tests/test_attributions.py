"""Attributions add up to predictions, also where two sales share an Id."""

import numpy as np
from pyspark.sql import Row
from pyspark.sql import functions as F

from tabreg.operators import cv
from tabreg.operators.linear import Penalty
from tabreg.plans import modelling
from tabreg.plans.context import Workflow

SPLIT = "feature threshold level".split()


def _tree(fold, splits, values, weights):
    return Row(fold=fold, splits=[Row(**dict(zip(SPLIT, s))) for s in splits], leaf_values=values, leaf_weights=weights)


def test_source_totals_are_predictions_less_the_base(spark, sf0001):
    res = cv.cross_validate_linear(Workflow(spark, sf0001).cv_rows(), [Penalty.lasso(0.001)])
    models = res.models[Penalty.lasso(0.001)]
    rows = res.rows.limit(40).drop("SalePrice").withColumn("SalePrice", F.explode(F.array(F.lit(1.0), F.lit(2.0)))).cache()
    found = cv.source_attributions(rows, models, ["Id", "SalePrice"])
    totals = {(r["Id"], r["SalePrice"]): r["total"] for r in found.groupBy("Id", "SalePrice").agg((F.first("base_value") + F.sum("shap")).alias("total")).collect()}
    expected = cv.per_fold(rows, models, ["Id", "SalePrice", "fold"]).collect()
    assert len(totals) == 80
    for r in expected:
        assert abs(totals[r["Id"], r["SalePrice"]] - r["prediction_log"]) < 1e-9


def test_attributions_are_taken_in_one_pass(spark, sf0001):
    res = cv.cross_validate_linear(Workflow(spark, sf0001).cv_rows(), [Penalty.lasso(0.001)])
    models = res.models[Penalty.lasso(0.001)]
    rows = spark.createDataFrame(res.rows.limit(30).collect(), res.rows.schema)
    for found in (cv.linear_attributions(rows, models), cv.source_attributions(rows, models, ["Id"])):
        assert found._jdf.queryExecution().optimizedPlan().toString().count("LogicalRDD") == 1
        assert found.select("Id").distinct().count() == 30


def test_a_level_missing_from_a_fold_can_be_stable(spark):
    rows = [(k, "zone_A", "zone", "A", 0.5) for k in (1, 2, 3, 4)] + [(k, "area", "area", None, float(k > 1)) for k in range(1, 6)]
    found = {r["feature"]: r for r in modelling.stability(spark.createDataFrame(rows, "fold int, feature string, source string, level string, coefficient double")).where("level = 'encoded'").collect()}
    assert (found["zone_A"]["status"], found["zone_A"]["nonzero_rate"]) == ("stable", 1.0)
    assert (found["area"]["status"], found["area"]["nonzero_rate"]) == ("unstable", 0.8)


def _mean_below(trees, t, row, known, node=0):
    """Prediction of one tree if only the features in ``known`` are."""
    inner = trees.feature.shape[1]
    if node >= inner:
        return trees.values[t, node - inner]
    bin_ = row[trees.feature[t, node]]
    right = trees.low[t, node] <= bin_ <= trees.high[t, node] or bin_ == trees.missing[t, node]
    if trees.feature[t, node] in known:
        return _mean_below(trees, t, row, known, 2 * node + 1 + right)
    leaves = lambda n: trees.weights[t, n - inner] if n >= inner else leaves(2 * n + 1) + leaves(2 * n + 2)
    total = leaves(node)
    return sum(leaves(c) / total * _mean_below(trees, t, row, known, c) for c in (2 * node + 1, 2 * node + 2)) if total else 0.0

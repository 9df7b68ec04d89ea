"""Permutation importance on rows the test builds, with a model that returns one feature."""

import math

import numpy as np
from pyspark.sql import functions as F

from tabreg.operators import explain
from tabreg.operators.features import LinearRecipe
from tabreg.operators.linear import LinearModel


def test_signal_matters_and_noise_does_not(spark):
    rows = [(i, 10 + 0.2 * (i - 1), float(i - 1), math.exp(10 + 0.2 * (i - 1)), (i - 1) // 4 + 1)
            for i in range(1, 13)]
    df = (spark.createDataFrame(rows, "Id long, signal double, noise double, SalePrice double, fold int")
          .withColumn("_y", F.log("SalePrice")))
    recipe = LinearRecipe(["signal", "noise"], [], [], {"signal": 0.0, "noise": 0.0},
                          {"signal": (0.0, 1.0), "noise": (0.0, 1.0)}, {}, {}, ())
    model = LinearModel(recipe, 0.0, np.array([1.0, 0.0]))
    models = {1: model, 2: model, 3: model}
    pairs = explain.donor_pairs(df, ["signal", "noise"], 5)
    table = explain.importance_table(explain.permutation_errors(pairs, models, ["signal", "noise"]))
    summary = {r["feature"]: r for r in explain.importance_summary(table).collect()}
    assert set(summary) == {"signal", "noise"}
    assert summary["signal"]["importance_mean"] > 0
    assert summary["noise"]["importance_mean"] == 0.0 and summary["noise"]["importance_max"] == 0.0
    base = table.agg(F.max("baseline_rmse")).first()[0]
    assert base < 1e-9
    assert table.where(F.col("fold").isNull()).count() == 10


def test_donors_are_a_permutation_within_each_fold(spark):
    df = spark.range(1, 301).select(F.col("id").alias("Id"), (F.col("id") % 3 + 1).cast("int").alias("fold"),
                                    (F.col("id") * 1.5).alias("x"))
    pairs = explain.donor_pairs(df, ["x"], 2, block_rows=16).collect()
    for rep in (1, 2):
        got = sorted((r["fold"], r["d_x"]) for r in pairs if r["repeat"] == rep)
        own = sorted((r["fold"], r["x"]) for r in pairs if r["repeat"] == rep)
        assert got == own


def test_pairs_are_made_and_scored_with_one_shuffle_of_the_rows(spark):
    df = spark.range(1, 41).select(F.col("id").alias("Id"), (F.col("id") % 2 + 1).cast("int").alias("fold"), (F.col("id") * 1.5).alias("x"), F.lit(1.0).alias("_y"))
    recipe = LinearRecipe(["x"], [], [], {"x": 0.0}, {"x": (0.0, 1.0)}, {}, {}, ())
    models = {k: LinearModel(recipe, 0.0, np.array([1.0])) for k in (1, 2)}
    errors = explain.permutation_errors(explain.donor_pairs(df, ["x"], 3), models, ["x"])
    plan = errors._jdf.queryExecution().sparkPlan().toString()
    assert "Join" not in plan and "Window" not in plan and "Union" not in plan
    assert errors.count() == 2 * 3 * 2

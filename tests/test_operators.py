"""Known-answer probes on small rows built by the tests."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from tabreg.operators import features, history, metrics, profile
from tabreg.operators.linear import GramStats, Penalty, coordinate_descent, solve
from tabreg.operators.split import FoldAssignment, HoldoutSplit, fold_ends, holdout_size


def test_holdout_size_and_fold_ends():
    assert holdout_size(11000) == 2200
    assert holdout_size(11001) == 2201
    assert fold_ends(1166) == [234, 467, 700, 933, 1166]
    assert fold_ends(3) == [1, 2, 3, 3, 3]


def test_split_ignores_duplicates_and_partitioning(spark):
    ids = spark.range(1, 2001).withColumnRenamed("id", "Id")
    doubled = ids.unionByName(ids.where("Id % 7 = 0")).repartition(13)
    a = HoldoutSplit.fit(ids)
    b = HoldoutSplit.fit(doubled)
    assert a.boundary == b.boundary and a.n_holdout == 400
    held = ids.where(a.is_holdout()).count()
    assert held == 400
    folds = FoldAssignment.fit(ids.where(~a.is_holdout()))
    sizes = [r["count"] for r in ids.where(~a.is_holdout()).groupBy(folds.fold().alias("f")).count()
             .orderBy("f").collect()]
    assert sizes == [320, 320, 320, 320, 320]


def test_prediction_errors_probe(spark):
    df = spark.createDataFrame([(1, 100000.0, "a"), (2, 200000.0, "b"), (3, 300000.0, "c")],
                               "Id long, SalePrice double, feature string")
    p = {1: math.log(110000), 2: math.log(180000), 3: math.log(300000)}
    d = df.withColumn("prediction_log", F.create_map(*[x for k, v in p.items() for x in (F.lit(k), F.lit(v))])[F.col("Id")])
    out = metrics.append_errors(d).orderBy("Id").collect()
    assert [round(r["error_price"], 6) for r in out] == [10000.0, -20000.0, 0.0]
    assert out[0].__fields__[-6:] == list(metrics.ERROR_COLUMNS)
    with pytest.raises(Exception):
        metrics.append_errors(df.withColumn("prediction_log", F.lit(None).cast("double"))).collect()


def test_structural_fill_probe(spark):
    df = spark.createDataFrame(
        [(0.0, 0.0, 0.0, 0.0, 0.0, None, None, None), (0.0, 1.0, 2.0, 400.0, 800.0, None, None, None),
         (0.0, 0.0, 1.0, 250.0, None, None, None, "Gd")],
        "PoolArea double, Fireplaces double, GarageCars double, GarageArea double, TotalBsmtSF double, "
        "FireplaceQu string, BsmtExposure string, PoolQC string")
    out = features.fill_structural(df).collect()
    assert [r["FireplaceQu"] for r in out] == ["NoFireplace", None, "NoFireplace"]
    assert [r["BsmtExposure"] for r in out] == ["NoBasement", None, None]
    assert [r["PoolQC"] for r in out] == ["NoPool", "NoPool", "Gd"]


def test_median_even_count_and_tied_mode(spark):
    df = spark.createDataFrame([(1.0, "b"), (2.0, "a"), (4.0, "b"), (10.0, "a"), (None, None)], "x double, c string")
    assert features.fit_medians(df, ["x"])[0]["x"] == 3.0
    assert features.fit_category_stats(df, ["c"])[0][0]["c"] == "a"
    empty = spark.createDataFrame([(None,), (None,)], "x double")
    assert features.fit_medians(empty, ["x"])[0]["x"] == 0.0


def test_adjusted_skewness(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (4.0,), (10.0,)], "x double")
    from tabreg.functions.exprs import adjusted_skew
    assert df.agg(adjusted_skew("x")).first()[0] == pytest.approx(1.4693, abs=1e-4)


def test_early_stopping_probe(spark):
    # Made-up validation curves for two folds.
    df = spark.createDataFrame(
        [(1, "x", "m", 7, 1, 1, 0.0, [0.5, 0.4, 0.3], [0.32, 0.24, 0.26], None),
         (2, "x", "m", 7, 2, 1, 0.0, [0.5, 0.4, 0.3], [0.33, 0.25, 0.22], None)],
        "history_id long, experiment_name string, model string, fold_seed long, fold int, patience int, "
        "min_delta double, train_rmse array<double>, validation_rmse array<double>, learning_rate array<double>")
    es = {r["history_id"]: r for r in history.early_stopping(df).collect()}
    assert es[1]["best_step"] == 2 and es[1]["stop_step"] == 3 and es[1]["stopped"]
    assert es[2]["best_step"] == 3 and not es[2]["stopped"]


def test_history_json_round_trip(spark, tmp_path):
    df = spark.createDataFrame(
        [(1, "x", "m", 7, 1, 30, 0.0001, [0.5, 0.4], [0.32, 0.24], [0.001, 0.001]),
         (2, "x", "m", 7, 2, 30, 0.0001, [0.5, 0.4], [0.33, 0.25], [0.001, 0.001]),
         (3, "y", "m", 7, 1, 30, 0.0001, [0.5, float("nan")], [0.3, 0.2], None)],
        "history_id long, experiment_name string, model string, fold_seed long, fold int, patience int, "
        "min_delta double, train_rmse array<double>, validation_rmse array<double>, learning_rate array<double>")
    records, refused = history.history_records(df)
    assert [r[0] for r in refused.collect()] == ["y"]
    path = str(tmp_path / "hist")
    history.write_history_json(records, path)
    back = history.read_history_json(spark, path, records.schema)
    assert sorted(map(str, back.collect())) == sorted(map(str, records.collect()))


def test_coordinate_descent_matches_kkt():
    rng = np.random.default_rng(0)
    x = rng.normal(size=(200, 6))
    y = x @ np.array([1.0, 0.0, -0.5, 0.0, 0.2, 0.0]) + rng.normal(scale=0.1, size=200)
    a = np.column_stack([np.ones(200), x, y])
    stats = GramStats(200.0, a.T @ a)
    b, w, ok = solve(stats, Penalty.lasso(0.05))
    r = y - b - x @ w
    g = (x - x.mean(0)).T @ r / 200
    assert ok
    assert np.all(np.abs(g) <= 0.05 + 1e-9)
    assert np.allclose(g[w != 0], 0.05 * np.sign(w[w != 0]), atol=1e-9)
    ols_b, ols_w, _ = solve(stats, Penalty.ols())
    ref = np.linalg.lstsq(np.column_stack([np.ones(200), x]), y, rcond=None)[0]
    assert np.allclose(np.r_[ols_b, ols_w], ref, atol=1e-10)
    w2, _ = coordinate_descent(np.eye(2) * 10, np.array([5.0, -0.1]), 10.0, 0.1, 0.0)
    assert w2[1] == 0.0


def test_cramers_v_single_level_and_bounds(spark):
    df = spark.createDataFrame([("a", "x", "k"), ("a", "y", "k"), ("b", "x", "k"), ("b", "y", "k"),
                                ("a", "x", "k"), ("b", None, "k")], "p string, q string, r string")
    from tabreg.spec import TableSpec
    v = {(r[0], r[1]): r[2] for r in profile.cramers_v_matrix(df, TableSpec("none", "none")).collect()}
    assert v[("p", "r")] == 0.0 and v[("q", "r")] == 0.0
    assert 0.0 <= v[("p", "q")] <= 1.0

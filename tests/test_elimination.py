"""Backward elimination against fits of every candidate on plain rows."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from tabreg.operators.elimination import eliminate
from tabreg.spec import TableSpec

SPEC = TableSpec("id", "price")


@pytest.fixture(scope="module")
def sales(spark):
    rng = np.random.default_rng(5)
    rows = []
    for i in range(240):
        size, noise, other = rng.normal(10, 2), rng.normal(), rng.normal()
        kind, junk = "abc"[rng.integers(3)], "xy"[rng.integers(2)]
        price = float(np.exp(0.1 * size + 0.3 * (kind == "a") + 0.05 * rng.normal()))
        rows.append((i, float(size), None if i % 9 == 0 else float(noise), float(other), None if i % 11 == 0 else kind, "rare" if i == 239 else junk, price, i % 5 + 1 if i < 200 else 0))
    return spark.createDataFrame(rows, "id bigint, size double, noise double, other double, kind string, junk string, price double, fold int").withColumn("_y", F.log("price"))


def design(fit, rows, dropped):
    """The columns of ``rows`` as a recipe fitted on ``fit`` gives them."""
    out = []
    for c in sorted({"size", "noise", "other"} - set(dropped)):
        filled, x = fit[c].fillna(fit[c].median()), rows[c].fillna(fit[c].median())
        out.append((x - filled.mean()) / filled.std(ddof=0))
    for c in sorted({"kind", "junk"} - set(dropped)):
        x = rows[c].fillna(fit[c].mode()[0])
        out += [(x == level).astype(float) for level in sorted(fit[c].dropna().unique())[1:]]
    return np.column_stack(out)


def plain_errors(train, holdout, dropped, l2=2.0):
    """Mean fold error, and the holdout's error under the mean of the fold models."""
    errors, predictions = [], []
    for fold in range(1, 6):
        fit, rest = train[train.fold != fold], train[train.fold == fold]
        x = design(fit, fit, dropped)
        mean, y = x.mean(axis=0), fit._y.mean()
        weights = np.linalg.solve((x - mean).T @ (x - mean) + l2 * np.eye(x.shape[1]), (x - mean).T @ (fit._y - y))
        predict = lambda rows: y + (design(fit, rows, dropped) - mean) @ weights
        errors.append(np.sqrt(np.mean((predict(rest) - rest._y) ** 2)))
        predictions.append(predict(holdout))
    return np.mean(errors), np.sqrt(np.mean((np.mean(predictions, axis=0) - holdout._y) ** 2))


def test_steps_equal_plain_refits(sales):
    train, holdout = sales.where("fold > 0"), sales.where("fold = 0").drop("fold")
    steps = eliminate(train.withColumnRenamed("fold", "_fold"), holdout, 2.0, SPEC, ())
    train, holdout = train.toPandas(), holdout.toPandas()
    left, dropped = {"size", "noise", "other", "kind", "junk"}, []
    assert len(steps) > 1
    for step in steps:
        if step.removed:
            tried = {c: plain_errors(train, holdout, [*dropped, c])[0] for c in left}
            assert min(tried, key=tried.get) == step.removed
            dropped.append(step.removed)
            left.remove(step.removed)
        assert (step.cv_rmse, step.holdout_rmse) == pytest.approx(plain_errors(train, holdout, dropped), rel=1e-9)
        assert step.features == len(left)
    assert {"size", "kind"} <= left
    assert all(plain_errors(train, holdout, [*dropped, c])[0] > steps[-1].cv_rmse - 1e-9 for c in left)


def test_empty_tables(sales):
    train, none = sales.where("fold > 0").withColumnRenamed("fold", "_fold"), sales.limit(0).drop("fold")
    assert eliminate(train.limit(0), none, 2.0, SPEC, ()) == []
    assert eliminate(train, none, 2.0, SPEC, ())[0].holdout_rmse is None

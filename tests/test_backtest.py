"""The yearly backtest against single fits, and its law: later sales never change an earlier year's model."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from tabreg.operators import cv as cvx
from tabreg.plans import modelling
from tabreg.plans.context import Workflow


def test_each_year_is_priced_by_a_fit_of_earlier_years(spark, sf0001):
    got = {r["sale_year"]: r for r in modelling.backtest_by_year(spark, sf0001).collect()}
    wf = Workflow(spark, sf0001)
    rows = cvx.training_rows(wf.homes).persist()
    flagged = [r["Id"] for r in wf.flags.select("Id").distinct().collect()]
    years = sorted(int(r[0]) for r in rows.select("YrSold").distinct().collect())
    assert sorted(got) == years[1:]
    for year in (years[3], years[-1]):
        # Later sales are left out here altogether, so the model can't have seen them.
        train = rows.where((F.col("YrSold") < year) & ~F.col("Id").isin(flagged))
        model = cvx.fit_linear(train, [modelling.LASSO])[modelling.LASSO]
        scored = rows.where(F.col("YrSold") == year).select("_y", model.predict_expr().alias("p")).toPandas()
        error = scored.p - scored._y
        want = train.count(), len(scored), np.sqrt((error**2).mean()), error.abs().mean(), scored._y.mean(), scored.p.mean()
        assert tuple(got[year])[1:] == pytest.approx(want, rel=1e-6)

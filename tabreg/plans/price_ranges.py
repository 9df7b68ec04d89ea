"""Listings priced with a range, and how often such ranges hold on sales that no model has seen."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabreg.operators import cv as cvx
from tabreg.operators.linear import LinearModel
from tabreg.operators.price_range import RangeWidths, fit_widths
from tabreg.plans.context import Workflow
from tabreg.plans.modelling import LASSO


def _fitted(wf: Workflow) -> tuple[dict[int, LinearModel], RangeWidths]:
    fitted = cvx.cross_validate_linear(wf.cv_rows(), [LASSO])
    errors = fitted.oof(LASSO, ["Neighborhood", "fold", "SalePrice"]).select("Neighborhood", "abs_error_log").persist()
    widths = fit_widths(errors, "Neighborhood", "abs_error_log")
    errors.unpersist()
    return fitted.models[LASSO], widths


def _ranged(rows: DataFrame, keep: list[str], models: dict[int, LinearModel], widths: RangeWidths) -> DataFrame:
    scored = cvx.score_fold_mean(rows, models, [*keep, "Neighborhood"], "_p").select("*", widths.width("Neighborhood").alias("_q"))
    return scored.select(*keep, "Neighborhood", F.exp(F.col("_p") - F.col("_q")).alias("low"), F.exp("_p").alias("price"), F.exp(F.col("_p") + F.col("_q")).alias("high"))


def price_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Price of every listing with the range that should hold the true price nine times in ten.

    A neighborhood's range is as wide as the out-of-fold errors of its own sales ask for.
    """
    wf = Workflow(spark, data_dir)
    return _ranged(wf.listings, ["Id"], *_fitted(wf))


def range_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per neighborhood: holdout sales, and the share whose price lies in its range."""
    wf = Workflow(spark, data_dir)
    sales = cvx.training_rows(wf.split.holdout_split.holdout(wf.homes))
    ranged = _ranged(sales, ["SalePrice"], *_fitted(wf))
    inside = F.col("SalePrice").between(F.col("low"), F.col("high")).cast("double")
    return ranged.groupBy("Neighborhood").agg(F.count("*").alias("sales"), F.avg(inside).alias("share_inside"))

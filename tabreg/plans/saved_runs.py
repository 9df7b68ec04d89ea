"""Jobs over saved out-of-fold predictions of earlier runs (``oof_predictions``).

Usable rows have a finite positive SalePrice and a finite prediction;
identical rows count once.  Alignment matches the runs lasso, catboost and
dnn by sale Id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tabreg.operators import blend, metrics
from tabreg.plans.context import Workflow
from tabreg.spec import BLEND_WEIGHTS

MODELS = list(BLEND_WEIGHTS)


def _usable(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.usable_predictions(Workflow(spark, data_dir).oof)


def prediction_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log and price errors of every usable saved prediction."""
    return metrics.prediction_errors(Workflow(spark, data_dir).oof)


def regression_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pooled log and price metrics per run."""
    return metrics.regression_metrics(_usable(spark, data_dir), ["experiment"])


def cv_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean and population sd of the per-fold log RMSE per run."""
    return metrics.cv_summary(_usable(spark, data_dir))


def fold_error_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, RMSE, MAE and largest absolute log error per run and fold."""
    return metrics.fold_error_summary(_usable(spark, data_dir), ["experiment", "fold"])


def largest_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five worst-predicted sales per run and fold."""
    return (metrics.largest_errors(_usable(spark, data_dir), ["experiment", "fold"], 5)
            .select("experiment", "fold", "rank", "Id", "SalePrice", "prediction_log", "error_log"))


def worst_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten worst-predicted sales per run overall."""
    return (metrics.largest_errors(_usable(spark, data_dir), ["experiment"], 10)
            .select("experiment", "rank", "Id", "fold", "SalePrice", "error_log"))


def regression_metrics_by_neighborhood(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log RMSE and price MAE per run and neighborhood of the sale."""
    wf = Workflow(spark, data_dir)
    return metrics.metrics_by_attribute(metrics.usable_predictions(wf.oof), wf.homes.select("Id", "Neighborhood"),
                                        "Id", "Neighborhood", "experiment", "neighborhood")


def align_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every Id of the three runs with the first failed alignment check (null if aligned)."""
    return blend.align(Workflow(spark, data_dir).oof, MODELS).select("Id", "models", "problem")


def blend_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Default-weight blend of the aligned runs with errors; misaligned Ids are dropped."""
    return blend.blend_predictions(Workflow(spark, data_dir).oof, BLEND_WEIGHTS, drop_misaligned=True)


def residual_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlation of the runs' log residuals over aligned Ids."""
    return blend.residual_correlations(Workflow(spark, data_dir).oof, MODELS)


def search_blend_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top ten lasso/catboost weight pairs in steps of 0.01 by pooled log RMSE."""
    r = blend.rank_grid(Workflow(spark, data_dir).oof, ["lasso", "catboost"], 100, 10)
    return r.select("rank", "w_lasso", "w_catboost", "rmse_log")


def offline_blend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top ten three-run weight points in steps of 0.025 by pooled log RMSE."""
    return blend.offline_blend(Workflow(spark, data_dir).oof, MODELS).ranking


def offline_blend_rejected(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ids the offline blend rejects, with the failed check."""
    return blend.offline_blend(Workflow(spark, data_dir).oof, MODELS).rejected


def cross_fit_blend_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weights chosen on four folds and scored on the fifth, per fold, with pooled RMSE."""
    return blend.cross_fit_weights(Workflow(spark, data_dir).oof, MODELS, 40)

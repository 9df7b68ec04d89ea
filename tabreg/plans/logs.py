"""Jobs over saved training histories (``fold_histories``) and tuning trials (``trials``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tabreg.operators import history
from tabreg.plans.context import Workflow


def _histories(spark: SparkSession, data_dir: str) -> DataFrame:
    return Workflow(spark, data_dir).table("fold_histories")


def _trials(spark: SparkSession, data_dir: str) -> DataFrame:
    return Workflow(spark, data_dir).table("trials")


def early_stopping(spark: SparkSession, data_dir: str) -> DataFrame:
    """Patience rule applied to each saved validation curve."""
    return history.early_stopping(_histories(spark, data_dir)).select(
        "history_id", "best_step", "best_rmse", "stop_step", "stopped", "steps_logged")


def learning_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and validation RMSE per step with the best step marked."""
    return history.learning_curves(_histories(spark, data_dir))


def training_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Best steps, steps run and best validation RMSE per experiment."""
    return history.training_summary(_histories(spark, data_dir))


def validate_histories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Histories that cannot be stored as strict JSON or are not a complete five-fold run."""
    return history.validate_histories(_histories(spark, data_dir))


def history_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """One nested record per experiment whose curves are all finite."""
    return history.history_records(_histories(spark, data_dir))[0]


def refused_histories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Experiments refused by the JSON writer because a curve holds NaN or infinity."""
    return history.history_records(_histories(spark, data_dir))[1]


def trial_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top 15 completed trials per study with gain over the baseline."""
    return history.trial_leaderboard(_trials(spark, data_dir))


def study_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trial counts by state, best trial and time span per study."""
    return history.study_progress(_trials(spark, data_dir))


def trial_fold_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spread of fold scores of each completed trial."""
    return history.trial_fold_spread(_trials(spark, data_dir))

"""Split and data-check jobs over ``homes``, ``listings``, ``outlier_flags`` and ``code_book``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabreg.operators import checks
from tabreg.plans.context import Workflow


def holdout_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct sale Id and whether it is held out (exactly ceil(0.2 n) are)."""
    return Workflow(spark, data_dir).split.holdout_table()


def exclude_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Status of each flagged Id: removed from dev, in the holdout, or not found."""
    return Workflow(spark, data_dir).split.exclusion_table()


def remaining_dev_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Development Ids left after removing flagged sales."""
    return Workflow(spark, data_dir).split.fold_keys.distinct()


def write_exclusion(spark: SparkSession, data_dir: str, out_dir: str) -> DataFrame:
    """Writes the remaining dev Ids and returns the flags that did not remove a dev sale.

    The returned rows (``in_holdout`` or ``not_found``) are the ones a
    reviewer must look at; they never stop the job.
    """
    wf = Workflow(spark, data_dir)
    wf.split.fold_keys.distinct().write.mode("overwrite").parquet(f"{out_dir}/remaining_dev_ids")
    return wf.split.exclusion_table().where(F.col("status") != "removed")


def assign_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fold 1-5 of each remaining dev Id; sizes differ by at most one, earlier folds larger."""
    return Workflow(spark, data_dir).split.fold_table()


def validate_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shape, key uniqueness and target validity of the labelled table."""
    return checks.validate_table(Workflow(spark, data_dir).homes)


def validate_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Holdout, excluded and fold Ids are disjoint and cover the input."""
    return checks.validate_split(Workflow(spark, data_dir).split)


def outlier_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Very large dev sales with price per square foot; large-but-cheap marked."""
    return checks.outlier_candidates(Workflow(spark, data_dir).dev())


def inconsistent_nulls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dev sales with contradictory basement-exposure or masonry nulls."""
    return checks.inconsistent_nulls(Workflow(spark, data_dir).dev())


def undocumented_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Category values of sales and listings missing from the code book."""
    wf = Workflow(spark, data_dir)
    return checks.undocumented_codes({"homes": wf.homes, "listings": wf.listings}, wf.table("code_book"))

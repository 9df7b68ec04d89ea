"""Shared inputs of the jobs: the tables of one folder and the fitted split."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from tabreg.operators.split import WorkflowSplit
from tabreg.sources.tables import load
from tabreg.spec import DEFAULT_SEED


class Workflow:
    """Lazy tables of ``data_dir`` and the holdout/exclusion/fold split of ``homes``.

    The split's cut points are fitted once in a workflow; a new one reads the
    tables again.
    """

    def __init__(self, spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED):
        self.spark = spark
        self.data_dir = data_dir
        self.seed = seed

    def table(self, name: str) -> DataFrame:
        return load(self.spark, self.data_dir, name)

    @cached_property
    def homes(self) -> DataFrame:
        return self.table("homes")

    @cached_property
    def listings(self) -> DataFrame:
        return self.table("listings")

    @cached_property
    def flags(self) -> DataFrame:
        return self.table("outlier_flags")

    @cached_property
    def oof(self) -> DataFrame:
        return self.table("oof_predictions")

    @cached_property
    def split(self) -> WorkflowSplit:
        return WorkflowSplit(self.homes, self.flags, seed=self.seed)

    def dev(self) -> DataFrame:
        """Development rows of homes: every row whose Id is not held out."""
        return self.split.dev_rows(self.homes)

    def cv_rows(self) -> DataFrame:
        """Development rows without flagged sales, with their fold."""
        return self.split.cv_rows(self.homes)

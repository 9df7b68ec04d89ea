"""Log of finished tuning trials that a search resumes from."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

TRIAL_SCHEMA = "study string, number int, params map<string,string>, fold_scores array<double>, value double, fitted_on string"


class TrialLog:
    """Append-only Parquet log of one study at ``path``.

    ``fitted_on`` is a fingerprint of the data and settings. A log that was begun with another one can't be resumed.
    """

    def __init__(self, spark: SparkSession, path: str, study: str, fitted_on: str):
        self.spark, self.path, self.study, self.fitted_on = spark, path, study, fitted_on
        if not self.trials().where(F.col("fitted_on") != fitted_on).isEmpty():
            raise ValueError(f"the data or settings of {study} have changed since its first trial")

    def trials(self) -> DataFrame:
        """Finished trials, each once, also where two searches ran it at the same time."""
        try:
            found = self.spark.read.schema(TRIAL_SCHEMA).parquet(self.path)
        except AnalysisException:
            found = self.spark.createDataFrame([], TRIAL_SCHEMA)
        return found.where(F.col("study") == self.study).dropDuplicates(["study", "number"])

    def finished(self) -> set[int]:
        return {r["number"] for r in self.trials().select("number").collect()}

    def append(self, number: int, params: dict[str, object], fold_scores: list[float]) -> None:
        row = (self.study, number, {k: str(v) for k, v in params.items()}, fold_scores, sum(fold_scores) / len(fold_scores), self.fitted_on)
        self.spark.createDataFrame([row], TRIAL_SCHEMA).coalesce(1).write.mode("append").parquet(self.path)

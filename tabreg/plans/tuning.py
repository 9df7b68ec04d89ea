"""Resumable hyper-parameter search for the lasso penalty.

Trial 0 is the baseline penalty; trial i draws log10(alpha) uniformly from
[-5, -2] with a seeded hash of (study, i), so a resumed study draws the
same values.  Finished trials are in a log and are not run again; changed
data or settings are refused.  Every trial is a full five-fold
cross-validation on the fixed folds, scored from one pass over the rows.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabreg.operators import cv as cvx
from tabreg.operators.fold_sums import score_penalties
from tabreg.operators.linear import Penalty
from tabreg.plans.context import Workflow
from tabreg.sources.model_store import fingerprint, shared_folder
from tabreg.sources.trial_log import TrialLog
from tabreg.spec import DEFAULT_SEED, LASSO_ALPHA

STUDY = "lasso_tuning_s000"


def sampled_alpha(study: str, number: int, seed: int = DEFAULT_SEED, low: float = -5.0, high: float = -2.0) -> float:
    """The penalty of a trial: the baseline for trial 0, else a seeded log-uniform draw."""
    if number == 0:
        return LASSO_ALPHA
    digest = hashlib.md5(f"{seed}:{study}:{number}".encode()).hexdigest()
    u = int(digest[:15], 16) / float(16 ** 15)
    return 10 ** (low + (high - low) * u)


def resume_study(rows: DataFrame, path: str, budget: int = 12, study: str = STUDY, seed: int = DEFAULT_SEED) -> DataFrame:
    """Runs the trials below ``budget`` that the log at ``path`` lacks, and returns all finished ones.

    ``rows`` carry ``_y`` = ln(target) and ``_fold``.
    """
    log = TrialLog(rows.sparkSession, path, study, fingerprint(rows, ("lasso", seed)))
    finished = log.finished()
    alphas = {n: sampled_alpha(study, n, seed) for n in range(budget) if n not in finished}
    if alphas:
        errors: dict[Penalty, list[float]] = {}
        for s in sorted(score_penalties(rows, [F.col("_fold")], [Penalty.lasso(a) for a in alphas.values()]), key=lambda s: s.fold):
            errors.setdefault(s.penalty, []).append((s.squared_error / s.rows) ** 0.5)
        for number, alpha in alphas.items():
            if found := errors.get(Penalty.lasso(alpha)):
                log.append(number, {"alpha": alpha}, found)
    return log.trials().drop("fitted_on")


def tuning_study(spark: SparkSession, data_dir: str) -> DataFrame:
    """Finished trials of the lasso study (baseline first), each a five-fold CV, best mean fold RMSE first.

    Each folder of tables has its own log in the shared folder.
    """
    rows = cvx.training_rows(Workflow(spark, data_dir).cv_rows()).withColumnRenamed("fold", "_fold").persist()
    path = f"{shared_folder(spark)}/trials/{hashlib.md5(data_dir.encode()).hexdigest()}"
    trials = resume_study(rows, path)
    rows.unpersist()
    return trials.orderBy("value", "number")

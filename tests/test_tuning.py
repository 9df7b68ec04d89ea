"""A tuning study resumes from its log, repeats no trial and refuses changed rows."""

import pytest
from pyspark.sql import functions as F

from tabreg.plans import tuning
from tabreg.plans.context import Workflow
from tabreg.operators import cv


def test_study_resumes_and_refuses_changed_rows(spark, sf0001, tmp_path, monkeypatch):
    rows = cv.training_rows(Workflow(spark, sf0001).cv_rows()).withColumnRenamed("fold", "_fold").persist()
    path, tried = str(tmp_path / "log"), []
    score = tuning.score_penalties
    monkeypatch.setattr(tuning, "score_penalties", lambda rows, folds, penalties: tried.append(len(penalties)) or score(rows, folds, penalties))
    first = {r["number"]: r for r in tuning.resume_study(rows, path, 2).collect()}
    more = {r["number"]: r for r in tuning.resume_study(rows, path, 3).collect()}
    again = tuning.resume_study(rows, path, 3)
    assert tried == [2, 1] and again.count() == 3
    assert set(first) == {0, 1} and all(more[n] == first[n] for n in first)
    assert all(len(r["fold_scores"]) == 5 and r["value"] == pytest.approx(sum(r["fold_scores"]) / 5) for r in more.values())
    with pytest.raises(ValueError, match="changed"):
        tuning.resume_study(rows.where(F.col("Id") > rows.agg(F.min("Id")).first()[0]), path, 3)
    rows.unpersist()

"""Training histories (per-fold learning curves) and tuning-trial logs.

Curves are arrays inside a row, so the patience rule, curve checks and
summaries run as higher-order array functions in the row's own task; only
the per-experiment roll-ups shuffle, and they are bounded by the number of
runs, not by the length of the curves.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

INF = float("inf")


def _gain(v: Column, best: Column, min_delta: Column) -> Column:
    """IEEE comparison: a NaN (or null) on either side is never a gain."""
    return F.coalesce(~F.isnan(v) & ~F.isnan(best) & (v < best - min_delta), F.lit(False))


def patience_walk(curve: Column, patience: Column, min_delta: Column) -> Column:
    """Walks a validation curve with the patience rule; returns struct(best, best_step).

    Step t (from 2) is a gain if v_t < best - min_delta; the walk stops at
    the first step with ``patience`` steps since the best one and no gain.
    """
    n = F.size(curve)
    steps = F.when(n >= 2, F.sequence(F.lit(2), n)).otherwise(F.array().cast("array<int>"))
    init = F.struct(F.element_at(curve, 1).alias("best"), F.lit(1).alias("best_step"), F.lit(False).alias("stop"))

    def step(acc, t):
        v = F.element_at(curve, t)
        gained = F.struct(v.alias("best"), t.alias("best_step"), F.lit(False).alias("stop"))
        kept = F.struct(acc["best"].alias("best"), acc["best_step"].alias("best_step"),
                        ((t - acc["best_step"]) >= patience).alias("stop"))
        return F.when(acc["stop"], acc).when(_gain(v, acc["best"], min_delta), gained).otherwise(kept)

    walked = F.aggregate(steps, init, step)
    return F.when(n >= 1, walked)


def early_stopping(histories: DataFrame) -> DataFrame:
    """Best step, best score and stop step of each saved validation curve."""
    h = histories.dropDuplicates()
    w = patience_walk(F.col("validation_rmse"), F.col("patience"), F.col("min_delta"))
    n = F.size("validation_rmse")
    out = h.select("history_id", "experiment_name", "model", "fold", w.alias("_w"), n.alias("steps_logged"),
                   "patience")
    best = F.col("_w.best_step")
    return out.select("history_id", "experiment_name", "model", "fold", best.cast("int").alias("best_step"),
                      F.col("_w.best").alias("best_rmse"),
                      F.least(F.col("steps_logged"), best + F.col("patience")).cast("int").alias("stop_step"),
                      (best + F.col("patience") <= F.col("steps_logged")).alias("stopped"),
                      F.col("steps_logged").cast("int"))


def learning_curves(histories: DataFrame, start_step: int = 1) -> DataFrame:
    """(history, step) rows of train and validation RMSE with the best step marked."""
    es = early_stopping(histories).select("history_id", "best_step")
    h = histories.dropDuplicates().join(es, "history_id")
    long = h.select("history_id", "experiment_name", "fold", "train_rmse", "best_step",
                    F.posexplode("validation_rmse").alias("pos", "validation_rmse"))
    step = (F.col("pos") + 1).cast("int")
    return (long.select("history_id", step.alias("step"), "experiment_name", "fold",
                        F.try_element_at(F.col("train_rmse"), step).alias("train_rmse"), "validation_rmse",
                        F.coalesce(step == F.col("best_step"), F.lit(False)).alias("is_best"))
            .where(F.col("step") >= start_step))


def training_summary(histories: DataFrame) -> DataFrame:
    """Per experiment: folds, best-step range and mean, mean steps run and mean best RMSE."""
    es = early_stopping(histories)
    return es.groupBy("experiment_name").agg(
        F.min("model").alias("model"), F.count_distinct("fold").cast("int").alias("folds"),
        F.min("best_step").cast("int").alias("min_best_step"), F.max("best_step").cast("int").alias("max_best_step"),
        F.avg("best_step").alias("mean_best_step"), F.avg("steps_logged").alias("mean_steps_run"),
        F.avg("best_rmse").alias("mean_best_rmse"))


def _any_nonfinite(arr: Column) -> Column:
    return F.coalesce(F.exists(arr, lambda x: F.isnan(x) | (F.abs(x) == INF)), F.lit(False))


def validate_histories(histories: DataFrame, n_folds: int = 5) -> DataFrame:
    """(history_id, problem) for each history that is repeated, non-finite, ragged, empty or has a bad fold set."""
    rep = Window.partitionBy("history_id")
    folds = Window.partitionBy("experiment_name")
    want = F.sequence(F.lit(1), F.lit(n_folds))
    h = histories.select(
        "history_id",
        (F.count(F.lit(1)).over(rep) > 1).alias("repeated"),
        (_any_nonfinite(F.col("train_rmse")) | _any_nonfinite(F.col("validation_rmse"))
         | _any_nonfinite(F.coalesce(F.col("learning_rate"), F.array().cast("array<double>")))).alias("non_finite"),
        ((F.size("train_rmse") != F.size("validation_rmse"))
         | (F.col("learning_rate").isNotNull() & (F.size("learning_rate") != F.size("validation_rmse"))))
        .alias("length_mismatch"),
        (F.size("validation_rmse") == 0).alias("empty"),
        (F.sort_array(F.collect_set("fold").over(folds)) != want).alias("fold_set"))
    problems = F.array(*[F.when(F.col(p), F.lit(p)) for p in
                         ("repeated", "non_finite", "length_mismatch", "empty", "fold_set")])
    return (h.select("history_id", F.explode(F.filter(problems, lambda p: p.isNotNull())).alias("problem"))
            .distinct())


def history_records(histories: DataFrame) -> tuple[DataFrame, DataFrame]:
    """One nested record per experiment, and the experiments refused for non-finite values.

    ``folds`` lists ``(fold, train_rmse, validation_rmse)`` ordered by fold
    then history id; the group is bounded by the folds of one run.
    """
    h = histories.dropDuplicates()
    bad = _any_nonfinite(F.col("train_rmse")) | _any_nonfinite(F.col("validation_rmse"))
    per = h.groupBy("experiment_name").agg(
        F.bool_or(bad).alias("_bad"), F.min("model").alias("model"),
        F.when(F.count_distinct("fold_seed") == 1, F.min("fold_seed")).alias("fold_seed"),
        F.min("patience").cast("int").alias("patience"), F.min("min_delta").alias("min_delta"),
        F.sort_array(F.collect_list(F.struct("fold", "history_id", "train_rmse", "validation_rmse"))).alias("_f"))
    folds = F.transform("_f", lambda x: F.struct(x["fold"].cast("int").alias("fold"), x["train_rmse"].alias("train_rmse"),
                                                 x["validation_rmse"].alias("validation_rmse")))
    records = per.where(~F.col("_bad")).select("experiment_name", "model", "fold_seed", "patience", "min_delta",
                                               folds.alias("folds"))
    refused = per.where(F.col("_bad")).select("experiment_name")
    return records, refused


def write_history_json(records: DataFrame, path: str) -> None:
    """Writes the records as strict JSON lines (refused experiments never reach here)."""
    records.write.mode("overwrite").option("allowNonNumericNumbers", False).json(path)


def read_history_json(spark, path: str, schema) -> DataFrame:
    return spark.read.schema(schema).json(path)


def current_trials(trials: DataFrame) -> DataFrame:
    """One row per (study, number): the latest completion, a null completion counting as earliest."""
    w = Window.partitionBy("study", "number").orderBy(F.col("datetime_complete").desc_nulls_last(),
                                                      F.col("trial_id").desc())
    return trials.withColumn("_r", F.row_number().over(w)).where(F.col("_r") == 1).drop("_r")


def trial_leaderboard(trials: DataFrame, top: int = 15) -> DataFrame:
    """Top completed trials per study with gain over the baseline trial and the best score so far."""
    done = current_trials(trials).where((F.col("state") == "COMPLETE") & F.col("value").isNotNull())
    by_study = Window.partitionBy("study")
    so_far = Window.partitionBy("study").orderBy("number").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ranked = done.select(
        "study", "number", "value",
        F.row_number().over(Window.partitionBy("study").orderBy("value", "number")).cast("int").alias("rank"),
        F.max(F.when(F.col("number") == 0, F.col("value"))).over(by_study).alias("baseline_value"),
        F.min("value").over(so_far).alias("best_so_far"))
    gain = F.try_divide(100.0 * (F.col("baseline_value") - F.col("value")), F.col("baseline_value"))
    return ranked.where(F.col("rank") <= top).select("study", "rank", F.col("number").cast("int"), "value",
                                                     "baseline_value", gain.alias("gain_pct"), "best_so_far")


def study_progress(trials: DataFrame) -> DataFrame:
    """Trial counts by state, best trial and time span of each study."""
    cur = current_trials(trials)
    done = (F.col("state") == "COMPLETE") & F.col("value").isNotNull()
    best = F.min(F.when(done, F.struct(F.col("value").alias("v"), F.col("number").alias("n"))))
    return cur.groupBy("study").agg(
        F.count_distinct("number").cast("int").alias("trials"),
        F.count_if(F.col("state") == "COMPLETE").cast("int").alias("complete"),
        F.count_if(F.col("state") == "PRUNED").cast("int").alias("pruned"),
        F.count_if(F.col("state") == "FAIL").cast("int").alias("failed"),
        F.count_if(F.col("state") == "RUNNING").cast("int").alias("running"),
        best.alias("_b"), F.min("datetime_start").alias("first_start"),
        F.max("datetime_complete").alias("last_complete"),
    ).select("study", F.substring_index("study", "_tuning", 1).alias("learner"), "trials", "complete", "pruned",
             "failed", "running", F.col("_b.n").cast("int").alias("best_number"), F.col("_b.v").alias("best_value"),
             "first_start", "last_complete")


def trial_fold_spread(trials: DataFrame) -> DataFrame:
    """Fold-score count, mean, sample sd and worst of each completed trial."""
    cur = current_trials(trials).where(F.col("state") == "COMPLETE")
    s = F.filter("fold_scores", lambda x: x.isNotNull())
    n = F.size(s)
    mean = F.aggregate(s, F.lit(0.0), lambda a, x: a + x) / n
    ss = F.aggregate(s, F.lit(0.0), lambda a, x: a + (x - mean) * (x - mean))
    return (cur.where(F.col("fold_scores").isNotNull() & (n >= 2))
            .select("study", F.col("number").cast("int"), n.cast("int").alias("folds"), mean.alias("mean_score"),
                    F.sqrt(ss / (n - 1)).alias("std_score"), F.array_max(s).alias("worst_score")))

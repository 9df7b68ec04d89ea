"""Composite runs: the end-to-end experiment, the whole profile, explanation and repeated CV."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabreg.functions.exprs import valid_positive
from tabreg.operators import cv as cvx
from tabreg.operators.fold_sums import score_penalties
from tabreg.operators.linear import Penalty
from tabreg.operators.metrics import append_errors
from tabreg.plans import modelling, reports
from tabreg.plans.context import Workflow
from tabreg.spec import DEFAULT_SEED, LASSO_ALPHA


def run_experiment(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                   alpha: float = LASSO_ALPHA) -> DataFrame:
    """Split, drop flagged sales, cross-validate the lasso, score the holdout and the listings.

    With ``out_dir`` it also writes the out-of-fold errors (worst first),
    the holdout errors and the listing prices as ``;``-separated CSV.
    Returns one summary row.
    """
    wf = Workflow(spark, data_dir)
    pen = Penalty.lasso(alpha)
    res = cvx.cross_validate_linear(wf.cv_rows(), [pen])
    oof = res.oof(pen)
    models = res.models[pen]
    ho = wf.split.holdout_split.holdout(wf.homes).where(valid_positive("SalePrice")).dropDuplicates()
    hold = append_errors(cvx.score_fold_mean(ho, models, ["Id", "SalePrice"]))
    listing_price = F.exp("prediction_log")
    priced = cvx.score_fold_mean(wf.listings, models, ["Id"]).select("Id", F.when(valid_positive(listing_price), listing_price)
                                .otherwise(F.raise_error(F.lit("invalid predicted price"))).alias("SalePrice"))
    if out_dir:
        oof.orderBy(F.desc("abs_error_log"), "Id").write.mode("overwrite").option("header", True) \
            .option("sep", ";").csv(f"{out_dir}/oof_errors")
        hold.orderBy(F.desc("abs_error_log"), "Id").write.mode("overwrite").option("header", True) \
            .option("sep", ";").csv(f"{out_dir}/holdout_errors")
        priced.write.mode("overwrite").option("header", True).option("sep", ";").csv(f"{out_dir}/predictions")
    summary = cvx.cv_score_summary(oof)
    h = hold.agg(F.sqrt(F.avg(F.col("error_log") ** 2)).alias("holdout_rmse"),
                 F.count(F.lit(1)).cast("bigint").alias("holdout_rows"))
    p = priced.agg(F.count(F.lit(1)).cast("bigint").alias("listings_priced"), F.avg("SalePrice").alias("mean_price"))
    return summary.crossJoin(h).crossJoin(p).withColumn("model", F.lit("lasso"))


PROFILE_REPORTS = {
    "table_overview": reports.table_overview,
    "duplicate_counts": reports.duplicate_counts,
    "near_constant": reports.near_constant,
    "missing_summary": reports.missing_summary,
    "true_missing_summary": reports.true_missing_summary,
    "value_counts": reports.value_counts,
    "describe_target": reports.describe_target,
    "iqr_summary": reports.iqr_summary,
    "iqr_outliers": reports.iqr_outliers,
    "crosstab_margins": reports.crosstab_margins,
    "group_summary": reports.group_summary,
    "target_correlations": reports.target_correlations,
    "correlation_matrix": reports.correlation_matrix,
    "eta_squared": reports.eta_squared,
    "cramers_v_matrix": reports.cramers_v_matrix,
    "skew_comparison": reports.skew_comparison,
    "numeric_profile": reports.numeric_profile,
    "histogram": reports.histogram,
    "box_stats": reports.box_stats,
}


def profile_homes(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Runs every profile report of the dev rows; with ``out_dir`` writes each as Parquet.

    Returns one row per report with its row count.
    """
    out = []
    for name, job in PROFILE_REPORTS.items():
        df = job(spark, data_dir)
        if out_dir:
            df.write.mode("overwrite").parquet(f"{out_dir}/{name}")
            df = spark.read.parquet(f"{out_dir}/{name}")
        out.append((name, df.count()))
    return spark.createDataFrame(out, "report string, rows bigint")


def explain_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explains the cross-validated lasso: mean absolute attribution per source feature, with its selection status."""
    res = modelling.lasso_cv(spark, data_dir)
    ranking = modelling.shap_ranking(res)
    status = (modelling.stability(modelling.coefficients(spark, res.models[modelling.LASSO])).where(F.col("level") == "source")
              .select(F.col("feature"), "folds_nonzero", "status"))
    return ranking.join(status, "feature", "left").orderBy("rank")


#: Strength and L1 share of the elastic nets compared under several fold seeds.
REPEATED_CV_CANDIDATES = ((0.0004, 0.9), (0.000225, 1.0), (0.00025, 1.0), (0.00025, 0.975), (0.000275, 1.0))


def repeated_cv(spark: SparkSession, data_dir: str, candidates=REPEATED_CV_CANDIDATES, n_seeds: int = 8) -> DataFrame:
    """Each elastic net under eight fold seeds: mean, sample sd and worst CV RMSE, mean pooled RMSE, non-zeros.

    Every seed draws new folds of the same development rows. One pass gives the sums from which all candidates
    are fitted and scored on all folds.
    """
    wf = Workflow(spark, data_dir)
    folds = [wf.split.with_fold_seed(DEFAULT_SEED + i).folds.fold("Id") for i in range(n_seeds)]
    rows = cvx.training_rows(wf.cv_rows().drop("fold")).persist()
    penalties = {Penalty.elastic_net(a, share): (a, share) for a, share in candidates}
    scores = [(*penalties[s.penalty], s.assignment, s.rows, s.squared_error, s.nonzero)
              for s in score_penalties(rows, folds, list(penalties))]
    rows.unpersist()
    scored = spark.createDataFrame(scores, "alpha double, l1_ratio double, seed int, rows bigint, sse double, nonzero int")
    runs = scored.groupBy("alpha", "l1_ratio", "seed").agg(
        F.avg(F.sqrt(F.col("sse") / F.col("rows"))).alias("cv_rmse"),
        F.sqrt(F.sum("sse") / F.sum("rows")).alias("pooled_rmse"), F.avg("nonzero").alias("nonzero"))
    return runs.groupBy("alpha", "l1_ratio").agg(
        F.avg("cv_rmse").alias("mean_cv_rmse"), F.stddev_samp("cv_rmse").alias("std_cv_rmse"),
        F.max("cv_rmse").alias("worst_cv_rmse"), F.avg("pooled_rmse").alias("mean_pooled_rmse"),
        F.avg("nonzero").alias("mean_nonzero"), F.count(F.lit(1)).cast("int").alias("seeds")).orderBy("mean_cv_rmse")

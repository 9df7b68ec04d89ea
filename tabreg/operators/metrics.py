"""Error tables and regression metrics of log-space predictions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tabreg.functions.exprs import finite, valid_positive

ERROR_COLUMNS = ("actual_log", "prediction_log", "prediction_price", "error_log", "abs_error_log", "error_price")


def append_errors(df: DataFrame, target: str = "SalePrice", prediction: str = "prediction_log") -> DataFrame:
    """Appends log- and price-space errors; error is prediction minus actual.

    ``actual_log`` is recomputed from the target, never copied.  A missing
    prediction fails the job rather than producing a silent null.
    """
    p = F.when(F.col(prediction).isNull(), F.raise_error(F.lit("missing prediction"))).otherwise(F.col(prediction))
    base = [c for c in df.columns if c not in ERROR_COLUMNS]
    out = df.select(*base, F.log(F.col(target)).alias("actual_log"), p.alias("prediction_log"))
    return out.withColumns({
        "prediction_price": F.exp("prediction_log"),
        "error_log": F.col("prediction_log") - F.col("actual_log"),
    }).withColumns({
        "abs_error_log": F.abs("error_log"),
        "error_price": F.col("prediction_price") - F.col(target),
    })


def usable_predictions(oof: DataFrame, target: str = "SalePrice", prediction: str = "prediction_log",
                       distinct: bool = True) -> DataFrame:
    """Rows with a finite positive target and a finite prediction; copies collapse."""
    d = oof.where(valid_positive(target) & finite(prediction))
    return d.dropDuplicates() if distinct else d


def prediction_errors(oof: DataFrame) -> DataFrame:
    """Every usable saved prediction (repeats kept) with its errors."""
    d = usable_predictions(oof, distinct=False)
    d = d.select("experiment", "model", "Id", "fold", "SalePrice", "prediction_log")
    return append_errors(d).select("experiment", "model", "Id", "fold", "SalePrice", *ERROR_COLUMNS)


def _elog(target: str, prediction: str) -> Column:
    return F.col(prediction) - F.log(F.col(target))


def metric_columns(target: str = "SalePrice", prediction: str = "prediction_log") -> list[Column]:
    """RMSE of log values; MAE, MSE, RMSE, R2, MAPE, SMAPE and WAPE of prices (last three in %)."""
    y = F.col(target)
    e_log = _elog(target, prediction)
    yhat = F.exp(F.col(prediction))
    e = yhat - y
    sst = F.var_pop(y) * F.count(y)
    return [
        F.count(F.lit(1)).cast("bigint").alias("rows"),
        F.sqrt(F.avg(e_log * e_log)).alias("rmse_log"),
        F.avg(F.abs(e)).alias("mae_dollars"),
        F.avg(e * e).alias("mse_dollars_squared"),
        F.sqrt(F.avg(e * e)).alias("rmse_dollars"),
        (1 - F.try_divide(F.sum(e * e), sst)).alias("r2"),
        (100 * F.avg(F.abs(e) / y)).alias("mape_pct"),
        (100 * F.avg(2 * F.abs(e) / (y + yhat))).alias("smape_pct"),
        (100 * F.try_divide(F.sum(F.abs(e)), F.sum(y))).alias("wape_pct"),
    ]


def regression_metrics(df: DataFrame, by: list[str] | None = None, target: str = "SalePrice",
                       prediction: str = "prediction_log") -> DataFrame:
    """Pooled metrics per group (one aggregate with partial aggregation)."""
    by = by or []
    g = df.groupBy(*by) if by else df
    return g.agg(*metric_columns(target, prediction))


def fold_error_summary(usable: DataFrame, by: list[str]) -> DataFrame:
    """Rows, RMSE and MAE of log error and the largest absolute log error per group."""
    e = _elog("SalePrice", "prediction_log")
    return usable.groupBy(*by).agg(F.count(F.lit(1)).cast("bigint").alias("rows"),
                                   F.sqrt(F.avg(e * e)).alias("rmse_log"), F.avg(F.abs(e)).alias("mae_log"),
                                   F.max(F.abs(e)).alias("max_abs_error_log"))


def cv_summary(usable: DataFrame, run: str = "experiment", fold: str = "fold") -> DataFrame:
    """Mean and population sd of the per-fold log RMSE, and the number of fold models."""
    e = _elog("SalePrice", "prediction_log")
    per_fold = usable.groupBy(run, fold).agg(F.sqrt(F.avg(e * e)).alias("fold_rmse"))
    return per_fold.groupBy(run).agg(F.avg("fold_rmse").alias("cv_rmse_mean"),
                                     F.stddev_pop("fold_rmse").alias("cv_rmse_std"),
                                     F.count(F.lit(1)).cast("int").alias("models"))


def largest_errors(usable: DataFrame, by: list[str], k: int) -> DataFrame:
    """The ``k`` largest absolute log errors per group, ties by key.

    ``row_number() <= k`` lets Spark insert a map-side group limit before
    the shuffle, so each partition sends at most ``k`` rows per group.
    """
    e = _elog("SalePrice", "prediction_log")
    d = usable.withColumn("error_log", e)
    w = Window.partitionBy(*by).orderBy(F.desc(F.abs("error_log")), "Id", "SalePrice", "prediction_log")
    return d.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= k)


def metrics_by_attribute(usable: DataFrame, attributes: DataFrame, key: str, attribute: str, run: str,
                         name: str) -> DataFrame:
    """Log RMSE and price MAE per run and attribute of the key.

    A key whose attribute rows disagree, or that has none, is left out.
    The attribute table is first reduced to one row per key.
    """
    consistent = (attributes.groupBy(key).agg(F.min(attribute).alias("_a"), F.max(attribute).alias("_b"))
                  .where((F.col("_a") == F.col("_b")) & F.col("_a").isNotNull())
                  .select(key, F.col("_a").alias(name)))
    e = _elog("SalePrice", "prediction_log")
    return (usable.join(consistent, key).groupBy(run, name)
            .agg(F.count(F.lit(1)).cast("bigint").alias("rows"), F.sqrt(F.avg(e * e)).alias("rmse_log"),
                 F.avg(F.abs(F.exp(F.col("prediction_log")) - F.col("SalePrice"))).alias("mae_dollars")))

"""Data checks run before modelling: table shape and target, split integrity, suspicious rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabreg.functions.exprs import broadcast_if_small, finite, unpivot_columns
from tabreg.operators.split import WorkflowSplit
from tabreg.spec import HOMES, TableSpec


def validate_table(df: DataFrame, spec: TableSpec = HOMES, expected_columns: int = 81) -> DataFrame:
    """Shape, key uniqueness and target validity in one aggregate; ``passed`` flags all."""
    y = F.col(spec.target)
    r = df.agg(F.count(F.lit(1)).cast("bigint").alias("row_count"),
               F.count_distinct(F.col(spec.key)).cast("bigint").alias("distinct_ids"),
               F.count_if(y.isNull() | F.isnan(y)).cast("bigint").alias("missing_targets"),
               F.count_if(y.isNotNull() & ~F.isnan(y) & ((y <= 0) | (F.abs(y) == float("inf"))))
               .cast("bigint").alias("nonpositive_targets"))
    r = r.select("row_count", F.lit(len(df.columns)).cast("int").alias("column_count"), "distinct_ids",
                 (F.col("row_count") - F.col("distinct_ids")).alias("repeated_id_rows"),
                 "missing_targets", "nonpositive_targets")
    return r.withColumn("passed", (F.col("column_count") == expected_columns) & (F.col("repeated_id_rows") == 0)
                        & (F.col("missing_targets") == 0) & (F.col("nonpositive_targets") == 0))


def validate_split(split: WorkflowSplit) -> DataFrame:
    """Holdout, excluded and fold keys are disjoint and together make up the input keys.

    The three sets are taken from their own outputs (holdout table,
    exclusion report, fold table) and compared in one grouped pass by key.
    """
    key = split.key
    ids = split.table.select(key).where(F.col(key).isNotNull()).distinct()
    tagged = (ids.select(key, F.lit(1).alias("inp"), F.lit(0).alias("ho"), F.lit(0).alias("ex"), F.lit(0).alias("fo"))
              .unionByName(split.holdout_table().where("holdout").select(
                  key, F.lit(0).alias("inp"), F.lit(1).alias("ho"), F.lit(0).alias("ex"), F.lit(0).alias("fo")))
              .unionByName(split.exclusion_table().where(F.col("status") == "removed").select(
                  key, F.lit(0).alias("inp"), F.lit(0).alias("ho"), F.lit(1).alias("ex"), F.lit(0).alias("fo")))
              .unionByName(split.fold_table().where(F.col("fold").isNotNull()).select(
                  key, F.lit(0).alias("inp"), F.lit(0).alias("ho"), F.lit(0).alias("ex"), F.lit(1).alias("fo"))))
    per = tagged.groupBy(key).agg(F.max("inp").alias("inp"), F.max("ho").alias("ho"), F.max("ex").alias("ex"),
                                  F.max("fo").alias("fo"))
    sets = F.col("ho") + F.col("ex") + F.col("fo")
    r = per.agg(F.sum("inp").cast("bigint").alias("input_ids"), F.sum("ho").cast("bigint").alias("holdout_ids"),
                F.sum("ex").cast("bigint").alias("excluded_ids"), F.sum("fo").cast("bigint").alias("fold_ids"),
                F.count_if(sets > 1).cast("bigint").alias("overlap_ids"),
                F.count_if((F.col("inp") == 1) & (sets == 0)).cast("bigint").alias("missing_ids"))
    r = r.select(*[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in
                   ("input_ids", "holdout_ids", "excluded_ids", "fold_ids", "overlap_ids", "missing_ids")])
    return r.withColumn("passed", (F.col("overlap_ids") == 0) & (F.col("missing_ids") == 0)
                        & (F.col("holdout_ids") + F.col("excluded_ids") + F.col("fold_ids") == F.col("input_ids")))


def outlier_candidates(dev: DataFrame, spec: TableSpec = HOMES, area: str = "GrLivArea",
                       min_area: float = 4000, cheap: float = 300000) -> DataFrame:
    """Very large sales with price per unit area; large-but-cheap ones marked. Copies once."""
    d = dev.where(F.col(area) > min_area).dropDuplicates()
    y = F.col(spec.target)
    return (d.select(spec.key, area, spec.target, F.try_divide(y, F.col(area)).alias("price_per_sqft"),
                     F.coalesce(y < cheap, F.lit(False)).alias("large_but_cheap"))
            .orderBy(F.desc(area), spec.key))


def inconsistent_nulls(dev: DataFrame, spec: TableSpec = HOMES) -> DataFrame:
    """Sales whose nulls contradict other columns, one row per (key, rule)."""
    rules = F.array(
        F.when(F.col("BsmtExposure").isNull() & F.coalesce(F.col("TotalBsmtSF") > 0, F.lit(False)),
               F.lit("basement_exposure")),
        F.when(F.col("MasVnrType").isNull() | F.col("MasVnrArea").isNull(), F.lit("masonry")))
    return (dev.select(spec.key, F.explode(F.filter(rules, lambda r: r.isNotNull())).alias("rule"))
            .distinct())


def undocumented_codes(tables: dict[str, DataFrame], code_book: DataFrame, spec: TableSpec = HOMES) -> DataFrame:
    """Category values that the code book does not list for their column, with row counts.

    Values are counted first (partial aggregation), so only the distinct
    ``(table, column, value)`` triples meet the code book.
    """
    parts = []
    for name, df in tables.items():
        cats = spec.categorical(df)
        long = unpivot_columns(df, [], cats, "column_name", "value")
        parts.append(long.where(F.col("value").isNotNull()).groupBy("column_name", "value")
                     .agg(F.count(F.lit(1)).cast("bigint").alias("rows")).withColumn("table", F.lit(name)))
    counts = parts[0]
    for p in parts[1:]:
        counts = counts.unionByName(p)
    book = code_book.select(F.col("column_name"), F.col("code").alias("value")).distinct()
    return (counts.join(broadcast_if_small(book), ["column_name", "value"], "left_anti")
            .select("table", "column_name", "value", "rows"))


def valid_usable_predictions(oof: DataFrame, target: str = "SalePrice", prediction: str = "prediction_log"
                             ) -> DataFrame:
    """Rows with a finite positive target and a finite prediction."""
    from tabreg.functions.exprs import valid_positive
    return oof.where(valid_positive(target) & finite(prediction))

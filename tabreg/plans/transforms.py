"""Feature-transformer jobs: statistics fitted on ``homes`` and applied to ``listings``.

The fit rows are all rows of ``homes`` (repeats counted); listings are
transformed with column expressions built from the fitted state.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tabreg.functions.exprs import broadcast_if_small, unpivot_columns, valid_positive
from tabreg.operators import features as fx
from tabreg.plans.context import Workflow
from tabreg.spec import HOMES, LINEAR, LOG1P_COLUMNS, ORDINAL_COLUMNS, STRUCTURAL_RULES


def log1p_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """ln(1 + x) of the four skewed area columns of each listing; a negative value fails the job."""
    lst = Workflow(spark, data_dir).listings
    return fx.log1p_columns(lst.select("Id", *LOG1P_COLUMNS), LOG1P_COLUMNS)


def fill_structural(spark: SparkSession, data_dir: str) -> DataFrame:
    """Structural labels of the 14 rule columns of each listing."""
    lst = Workflow(spark, data_dir).listings
    cols = [c for rule in STRUCTURAL_RULES for c in rule.columns]
    return fx.fill_structural(lst, STRUCTURAL_RULES).select("Id", *cols)


def impute_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listings with null numbers replaced by the sales' medians."""
    wf = Workflow(spark, data_dir)
    nums = HOMES.numeric(wf.homes)
    med = fx.fit_medians(wf.homes, nums)[fx.ALL]
    return wf.listings.select("Id", *[F.coalesce(F.col(c), F.lit(med[c])).alias(c) for c in nums])


def impute_mode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listings with null categories replaced by the sales' most frequent value."""
    wf = Workflow(spark, data_dir)
    cats = HOMES.categorical(wf.homes)
    modes = fx.fit_modes(wf.homes, cats).get(fx.ALL, {})
    return wf.listings.select("Id", *[F.coalesce(F.col(c), F.lit(modes.get(c))).alias(c) for c in cats])


def standard_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Median-imputed listing numbers centred and scaled by the sales' mean and population sd."""
    wf = Workflow(spark, data_dir)
    nums = HOMES.numeric(wf.homes)
    med = fx.fit_medians(wf.homes, nums)
    mom = fx.fit_moments(wf.homes, nums, med)[fx.ALL]
    m = med[fx.ALL]
    return wf.listings.select("Id", *[
        ((F.coalesce(F.col(c), F.lit(m[c])) - F.lit(mom[c][0])) / F.lit(mom[c][1])).alias(c) for c in nums])


def _long_positions(listings: DataFrame, cats: list[str], vocab: dict[str, list[str]]) -> DataFrame:
    """(Id, feature, position, k) with position the 1-based level of the value, null if unseen."""
    arr = F.array(*[F.struct(F.lit(c).alias("feature"),
                             fx.position_expr(F.col(c), vocab.get(c, [])).alias("position"),
                             F.lit(len(vocab.get(c, []))).alias("k")) for c in cats])
    return listings.select("Id", F.inline(arr))


def one_hot_drop_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """Slot set by each listing category when the first sorted level is dropped (null: all zeros)."""
    wf = Workflow(spark, data_dir)
    cats = HOMES.categorical(wf.homes)
    vocab = fx.fit_vocabulary(wf.homes, cats).get(fx.ALL, {})
    long = _long_positions(wf.listings, cats, vocab)
    return long.select("Id", "feature", F.when(F.col("position") > 1, F.col("position") - 1).cast("int")
                       .alias("level_index"), F.greatest(F.col("k") - 1, F.lit(0)).cast("int").alias("width"))


def one_hot_full(spark: SparkSession, data_dir: str) -> DataFrame:
    """Slot set by each listing category, one slot per sorted level (null: all zeros)."""
    wf = Workflow(spark, data_dir)
    cats = HOMES.categorical(wf.homes)
    vocab = fx.fit_vocabulary(wf.homes, cats).get(fx.ALL, {})
    long = _long_positions(wf.listings, cats, vocab)
    return long.select("Id", "feature", F.col("position").cast("int").alias("level_index"),
                       F.col("k").cast("int").alias("width"))


def category_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Embedding index of each listing category: 0 for null, unseen or 'Unknown'; levels from 1."""
    wf = Workflow(spark, data_dir)
    cats = HOMES.categorical(wf.homes)
    vocab = fx.fit_vocabulary(wf.homes, cats, skip=("Unknown",)).get(fx.ALL, {})
    long = _long_positions(wf.listings, cats, vocab)
    return long.select("Id", "feature", F.coalesce(F.col("position"), F.lit(0)).cast("int").alias("index"),
                       (F.col("k") + 1).cast("int").alias("cardinality"))


def standardize_target(spark: SparkSession, data_dir: str) -> DataFrame:
    """Z-score of ln price (population sd over valid sales); a zero sd fails the job."""
    homes = Workflow(spark, data_dir).homes
    d = homes.where(valid_positive("SalePrice")).select("Id", "SalePrice", F.log("SalePrice").alias("_y"))
    mom = d.agg(F.avg("_y").alias("mu"), F.stddev_pop("_y").alias("sd"))
    sd = F.when(F.col("sd") > 0, F.col("sd")).otherwise(F.raise_error(F.lit("target has zero standard deviation")))
    return (d.select("Id", "SalePrice", "_y").distinct().crossJoin(F.broadcast(mom))
            .select("Id", "SalePrice", ((F.col("_y") - F.col("mu")) / sd).alias("target_z")))


def feature_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Slot, name, source column and level of each design column of the linear recipe."""
    homes = Workflow(spark, data_dir).homes
    recipe = fx.fit_linear_recipes(homes, LINEAR.numeric(homes), LINEAR.categorical(homes), LOG1P_COLUMNS)[fx.ALL]
    rows = [(i + 1, enc, src, lvl) for i, (enc, src, lvl) in enumerate(recipe.slots)]
    return spark.createDataFrame(rows, "slot int, encoded string, source string, level string")


def ordinal_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality grades scored by code-book order, best highest; unseen or null is 0."""
    wf = Workflow(spark, data_dir)
    book = (wf.table("code_book").where(F.col("column_name").isin(*ORDINAL_COLUMNS))
            .select("column_name", "code", "position").distinct())
    codes: dict[str, list[tuple[str, int]]] = {}
    for r in book.collect():
        codes.setdefault(r["column_name"], []).append((r["code"], r["position"]))
    arr = []
    for c in ORDINAL_COLUMNS:
        items = codes.get(c, [])
        k = len({code for code, _ in items})
        if items:
            m = F.create_map(*[x for code, p in items for x in (F.lit(code), F.lit(k + 1 - p))])
            score = F.coalesce(F.when(F.col(c).isNotNull(), F.try_element_at(m, F.col(c))), F.lit(0))
        else:
            score = F.lit(0)
        arr.append(F.struct(F.lit(c).alias("feature"), score.cast("int").alias("score")))
    return wf.listings.select("Id", F.inline(F.array(*arr)))


def impute_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing indicators and neighborhood-median lot frontage with a global fallback."""
    wf = Workflow(spark, data_dir)
    by_hood = wf.homes.groupBy("Neighborhood").agg(F.median("LotFrontage").alias("_hood"))
    overall = wf.homes.agg(F.median("LotFrontage").alias("_all"))
    return (wf.listings.join(broadcast_if_small(by_hood, 100_000), "Neighborhood", "left")
            .crossJoin(F.broadcast(overall))
            .select("Id", F.col("LotFrontage").isNull().cast("int").alias("lot_frontage_missing"),
                    F.col("MasVnrArea").isNull().cast("int").alias("masonry_missing"),
                    F.coalesce("LotFrontage", "_hood", "_all").alias("lot_frontage_filled")))


def quantile_transform(spark: SparkSession, data_dir: str, columns=("GrLivArea", "LotArea", "TotalBsmtSF")
                       ) -> DataFrame:
    """Mid-rank quantile of each listing area among the sales' values of that column.

    q = (fit values below x + half the fit values equal to x) / n.  The fit
    values are first counted per distinct value; a running sum over the
    sorted distinct values of each column (listing values merged in with
    count 0) gives the counts below, so no row is compared with another.
    """
    wf = Workflow(spark, data_dir)
    fit = (unpivot_columns(wf.homes, [], list(columns), "feature", "value", cast="double")
           .where(F.col("value").isNotNull()).groupBy("feature", "value").agg(F.count(F.lit(1)).alias("c")))
    lst = unpivot_columns(wf.listings, ["Id"], list(columns), "feature", "value", cast="double")
    probes = lst.where(F.col("value").isNotNull()).select("feature", "value").distinct().withColumn("c", F.lit(0))
    merged = fit.unionByName(probes).groupBy("feature", "value").agg(F.sum("c").alias("eq"))
    w = Window.partitionBy("feature").orderBy("value").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    tot = Window.partitionBy("feature")
    cdf = merged.select("feature", "value", "eq", F.sum("eq").over(w).alias("le"), F.sum("eq").over(tot).alias("n"))
    q = F.try_divide(F.col("le") - F.col("eq") + 0.5 * F.col("eq"), F.col("n"))
    table = cdf.select("feature", "value", q.alias("q"))
    return lst.join(table, ["feature", "value"], "left").select("Id", "feature", F.col("q").cast("double"))


def derived_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ages, total area and baths, porch area and presence flags of each listing."""
    c = F.col
    return Workflow(spark, data_dir).listings.select(
        "Id",
        (c("YrSold") - c("YearBuilt")).alias("house_age"),
        (c("YrSold") - c("YearRemodAdd")).alias("remodel_age"),
        (c("TotalBsmtSF") + c("FirstFlrSF") + c("SecondFlrSF")).alias("total_sf"),
        (c("FullBath") + 0.5 * c("HalfBath") + c("BsmtFullBath") + 0.5 * c("BsmtHalfBath")).alias("total_baths"),
        (c("WoodDeckSF") + c("OpenPorchSF") + c("EnclosedPorch") + c("ThreeSsnPorch") + c("ScreenPorch"))
        .alias("porch_sf"),
        (c("PoolArea") > 0).alias("has_pool"),
        (c("GarageArea") > 0).alias("has_garage"),
        (c("TotalBsmtSF") > 0).alias("has_basement"),
        (c("Fireplaces") > 0).alias("has_fireplace"),
        (c("SecondFlrSF") > 0).alias("has_second_floor"))


def knn_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each listing priced by the mean log price of its 5 nearest sales (exact, scaled 7-feature space)."""
    from tabreg.operators.knn import knn_predict
    from tabreg.spec import KNN_FEATURES, KNN_LOG1P
    wf = Workflow(spark, data_dir)
    return knn_predict(wf.homes, wf.listings, KNN_FEATURES, KNN_LOG1P, exact=True).select(
        "Id", "prediction_log", "prediction_price")


def knn_regression_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each listing priced by 5 near sales, none more than a tenth farther than the one it stands for."""
    from tabreg.operators.knn import knn_predict
    from tabreg.spec import KNN_FEATURES, KNN_LOG1P
    wf = Workflow(spark, data_dir)
    return knn_predict(wf.homes, wf.listings, KNN_FEATURES, KNN_LOG1P, exact=False).select(
        "Id", "prediction_log", "prediction_price", "neighbours")

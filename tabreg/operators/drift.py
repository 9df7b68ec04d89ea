"""Compare the distribution of every feature in two tables, such as past sales and rows to be priced."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Parts of a number's distinct values that are summed apart.
PARTS = 256


def _value_counts(base: DataFrame, new: DataFrame, columns: list[str], kind: str) -> DataFrame:
    """Rows of both tables by feature and value, summed before they are shuffled; NaN counts as null, -0 as 0."""
    value = lambda c: F.nanvl(F.col(c).cast("double"), F.lit(None)) + 0.0 if kind == "double" else F.col(c)
    pairs = F.inline(F.array(*(F.struct(F.lit(c).alias("feature"), value(c).alias("value")) for c in columns)))
    both = base.select(pairs).withColumn("is_new", F.lit(False)).unionByName(new.select(pairs).withColumn("is_new", F.lit(True)))
    return both.groupBy("feature", "value").agg(F.count_if(~F.col("is_new")).alias("base"), F.count_if("is_new").alias("new"))


def _running_gaps(counts: DataFrame, totals: DataFrame) -> DataFrame:
    """Difference between the shares of both tables up to each value of a number.

    Values are cut into parts at quantiles. Sums of whole parts give each part its start, so no task needs all values of
    a feature.
    """
    known = counts.where("value IS NOT NULL")
    cuts = known.groupBy("feature").agg(F.percentile_approx("value", [i / PARTS for i in range(1, PARTS)], 10_000).alias("cuts"))
    known = known.join(F.broadcast(cuts), "feature").withColumn("part", F.size(F.filter("cuts", lambda c: c < F.col("value")))).drop("cuts")
    parts = known.groupBy("feature", "part").agg(F.sum("base").alias("base_before"), F.sum("new").alias("new_before"))
    before = Window.partitionBy("feature").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.withColumns({c: F.coalesce(F.sum(c).over(before), F.lit(0)) for c in ("base_before", "new_before")})
    upto = Window.partitionBy("feature", "part").orderBy("value")
    share = lambda c: F.try_divide(F.sum(c).over(upto) + F.col(f"{c}_before"), F.col(f"{c}_total"))
    return known.join(F.broadcast(parts), ["feature", "part"]).join(F.broadcast(totals), "feature").select("feature", F.abs(share("base") - share("new")).alias("gap"))


def _drift(base: DataFrame, new: DataFrame, columns: list[str], kind: str) -> DataFrame:
    counts = _value_counts(base, new, columns, kind).persist()
    known, seen = F.col("value").isNotNull(), F.when(F.col("base") > 0, F.col("value"))
    total = lambda c: F.coalesce(F.sum(F.when(known, F.col(c))), F.lit(0)).alias(f"{c}_total")
    null_pct = lambda c: F.try_divide(100.0 * F.coalesce(F.sum(F.when(~known, F.col(c))), F.lit(0)), F.sum(c)).alias(f"{c}_null_pct")
    totals = counts.groupBy("feature").agg(total("base"), total("new"), null_pct("base"), null_pct("new"), F.min(seen).alias("low"), F.max(seen).alias("high"))
    placed = counts.where(known).join(F.broadcast(totals), "feature")
    if kind == "double":
        gaps, distance = _running_gaps(counts, totals), F.max("gap")
        is_unseen = F.coalesce(~F.col("value").between(F.col("low"), F.col("high")), F.lit(True))
    else:
        share = lambda c: F.try_divide(F.col(c), F.col(f"{c}_total"))
        gaps, distance = placed.select("feature", F.abs(share("base") - share("new")).alias("gap")), F.sum("gap") / 2
        is_unseen = F.col("base") == 0
    unseen = placed.where(is_unseen).groupBy("feature").agg(F.sum("new").alias("unseen"))
    found = totals.join(gaps.groupBy("feature").agg(distance.alias("distance")), "feature", "left").join(unseen, "feature", "left")
    return found.select("feature", "base_null_pct", "new_null_pct", "distance", F.coalesce("unseen", F.lit(0)).alias("unseen"))


def feature_drift(base: DataFrame, new: DataFrame, numeric: list[str], categorical: list[str]) -> DataFrame:
    """For each feature: percent of nulls in both tables, the distance of their distributions and unseen new values.

    The distance of a number is the largest difference between the shares of rows up to any value, that of a category
    half the sum of the differences between the shares of its values; both are 0 for equal and 1 for disjoint
    distributions, and null if a table has no value. A new value is unseen if it lies outside the range of ``base``, or, for
    a category, doesn't occur there.
    """
    return _drift(base, new, numeric, "double").unionByName(_drift(base, new, categorical, "string"))

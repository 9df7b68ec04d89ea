"""Profiling reports of the development rows.

Each report covers all of its columns in a fixed number of scans: one wide
``agg`` or one ``unpivot`` followed by a grouped aggregate with map-side
partial aggregation.  Results are small tables (a row per column, level or
bin) whatever the size of the input.
"""

from __future__ import annotations

from itertools import chain

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from tabreg.functions.exprs import adjusted_skew, broadcast_if_small, pearson, unpivot_columns, valid_positive
from tabreg.operators.selection import quantiles
from tabreg.spec import HOMES, PROFILE_ONLY_RULES, STRUCTURAL_RULES, StructuralRule, TableSpec
from tabreg.operators.features import fill_structural, fit_category_stats, guard_expr, position_expr


def _with_log_target(dev: DataFrame, spec: TableSpec) -> DataFrame:
    return dev.where(valid_positive(spec.target)).withColumn("_y", F.log(F.col(spec.target)))


def table_overview(dev: DataFrame, spec: TableSpec = HOMES) -> DataFrame:
    """Row count and, per column, its role, Spark type and non-null count."""
    fields = dev.schema.fields
    counts = dev.agg(F.count(F.lit(1)).alias("_rows"), *[F.count(F.col(f.name)).alias(f.name) for f in fields])
    long = counts.unpivot(["_rows"], [f.name for f in fields], "column_name", "non_null")

    def kind(f):
        if f.name == spec.key:
            return "key"
        if f.name == spec.target:
            return "target"
        return "numeric" if isinstance(f.dataType, NumericType) else "categorical"

    meta = dev.sparkSession.createDataFrame(
        [(f.name, kind(f), f.dataType.simpleString()) for f in fields],
        "column_name string, kind string, data_type string")
    return (long.join(F.broadcast(meta), "column_name")
            .select("column_name", "kind", "data_type", F.col("non_null").cast("bigint"),
                    F.col("_rows").cast("bigint").alias("rows")))


def duplicate_counts(dev: DataFrame, spec: TableSpec = HOMES) -> DataFrame:
    """Repeated rows three ways: whole row, row without key, features only.

    Nested grouping (all columns, then without the key, then without the
    target) keeps every shuffle behind a map-side partial aggregation, so a
    group of copies collapses before it moves.
    """
    feats = spec.features(dev)
    full = [spec.key, *feats, spec.target]
    no_key = [*feats, spec.target]
    g1 = dev.groupBy(*full).agg(F.count(F.lit(1)).alias("n"))
    g2 = g1.groupBy(*no_key).agg(F.sum("n").alias("n"), F.count(F.lit(1)).alias("d_full"))
    g3 = g2.groupBy(*feats).agg(F.sum("n").alias("n"), F.sum("d_full").alias("d_full"),
                                F.count(F.lit(1)).alias("d_no_key"))
    tot = g3.agg(F.sum("n").alias("n"), F.sum("d_full").alias("d_full"), F.sum("d_no_key").alias("d_no_key"),
                 F.count(F.lit(1)).alias("d_feat"))
    n = F.coalesce(F.col("n"), F.lit(0))
    return tot.select((n - F.coalesce(F.col("d_full"), F.lit(0))).cast("bigint").alias("full_rows"),
                      (n - F.coalesce(F.col("d_no_key"), F.lit(0))).cast("bigint").alias("without_key"),
                      (n - F.col("d_feat")).cast("bigint").alias("features_only"))


def decimal_text(x) -> "F.Column":
    """A number as plain decimal text ('65.0', '10000000.0'), never in exponent form."""
    x = x.cast("double")
    whole = (x == F.floor(x)) & (F.abs(x) < 1e15)
    return F.when(whole, F.concat(F.floor(x).cast("bigint").cast("string"), F.lit(".0"))).otherwise(x.cast("string"))


def _value_text(df: DataFrame, columns: list[str]) -> DataFrame:
    """Long form with the value as text and, for numbers, also as a double."""
    numeric = {f.name for f in df.schema.fields if isinstance(f.dataType, NumericType)}
    arr = F.array(*[F.struct(F.lit(c).alias("feature"),
                             (decimal_text(F.col(c)) if c in numeric else F.col(c)).alias("value"),
                             (F.col(c).cast("double") if c in numeric else F.lit(None).cast("double")).alias("num"))
                    for c in columns])
    return df.select(F.inline(arr))


def near_constant(dev: DataFrame, spec: TableSpec = HOMES, threshold: float = 95.0) -> DataFrame:
    """Distinct values (null counts as one), top value and share, constant flags."""
    feats = spec.features(dev)
    rows = dev.agg(F.count(F.lit(1)).alias("rows"))
    cells = _value_text(dev, feats).groupBy("feature", "value", "num").agg(F.count(F.lit(1)).alias("c"))
    # Most rows first, then the smallest value (numbers by value), null last.
    order_key = F.struct((-F.col("c")).alias("neg"), F.col("value").isNull().alias("isnull"),
                         F.col("num").alias("num"), F.col("value").alias("value"), F.col("c").alias("c"))
    per = cells.groupBy("feature").agg(F.count(F.lit(1)).alias("distinct_values"), F.min(order_key).alias("top"))
    share = F.try_divide(100.0 * F.col("top.c"), F.col("rows"))
    return (per.crossJoin(rows)
            .select("feature", F.col("distinct_values").cast("bigint"), F.col("top.value").alias("top_value"),
                    share.alias("top_share"),
                    (F.col("distinct_values") == 1).alias("is_constant"),
                    ((F.col("distinct_values") > 1) & (share >= threshold)).alias("is_near_constant")))


def missing_summary(dev: DataFrame, spec: TableSpec = HOMES) -> DataFrame:
    """Null count and share of each feature that has nulls, highest first."""
    feats = spec.features(dev)
    types = {f.name: f.dataType.simpleString() for f in dev.schema.fields}
    wide = dev.agg(F.count(F.lit(1)).alias("_rows"),
                   *[F.count_if(F.col(c).isNull()).alias(c) for c in feats])
    long = wide.unpivot(["_rows"], feats, "feature", "missing_count")
    meta = dev.sparkSession.createDataFrame([(c, types[c]) for c in feats], "feature string, data_type string")
    return (long.where(F.col("missing_count") > 0).join(F.broadcast(meta), "feature")
            .select("feature", F.col("missing_count").cast("bigint"),
                    F.try_divide(100.0 * F.col("missing_count"), F.col("_rows")).alias("missing_share"),
                    "data_type")
            .orderBy(F.desc("missing_count"), "feature"))


def structural_guards(rules=(*STRUCTURAL_RULES, *PROFILE_ONLY_RULES)) -> dict[str, object]:
    """Column name to the guard under which its null is structural."""
    out = {}
    for rule in rules:
        for c in rule.columns:
            out[c] = guard_expr(rule)
    return out


def true_missing_summary(dev: DataFrame, spec: TableSpec = HOMES,
                         rules: tuple[StructuralRule, ...] = (*STRUCTURAL_RULES, *PROFILE_ONLY_RULES)) -> DataFrame:
    """Null counts after setting aside structural nulls (a guard over a null number is false)."""
    feats = spec.features(dev)
    guards = structural_guards(rules)

    def true_null(c):
        g = guards.get(c)
        return F.col(c).isNull() & ~F.coalesce(g, F.lit(False)) if g is not None else F.col(c).isNull()

    wide = dev.agg(F.count(F.lit(1)).alias("_rows"), *[F.count_if(true_null(c)).alias(c) for c in feats])
    long = wide.unpivot(["_rows"], feats, "feature", "missing_count")
    return (long.where(F.col("missing_count") > 0)
            .select("feature", F.col("missing_count").cast("bigint"),
                    F.try_divide(100.0 * F.col("missing_count"), F.col("_rows")).alias("missing_share"))
            .orderBy(F.desc("missing_count"), "feature"))


def value_counts(dev: DataFrame, spec: TableSpec = HOMES, rules=STRUCTURAL_RULES) -> DataFrame:
    """Counts per categorical value (null included) before and after structural labelling.

    Both sides come from one unpivot and one grouped count, so no join is
    needed and a value absent from one side simply counts 0 there.
    """
    cats = spec.categorical(dev)
    wide = fill_structural(dev.select(*[F.col(c).alias(f"_raw_{c}") for c in cats], *dev.columns), rules)
    arr = F.array(*chain.from_iterable(
        (F.struct(F.lit(c).alias("feature"), F.col(f"_raw_{c}").alias("value"), F.lit(1).alias("raw"),
                  F.lit(0).alias("filled")),
         F.struct(F.lit(c).alias("feature"), F.col(c).alias("value"), F.lit(0).alias("raw"),
                  F.lit(1).alias("filled")))
        for c in cats))
    return (wide.select(F.inline(arr)).groupBy("feature", "value")
            .agg(F.sum("raw").cast("bigint").alias("raw_count"), F.sum("filled").cast("bigint").alias("filled_count")))


def describe_target(dev: DataFrame, spec: TableSpec = HOMES) -> DataFrame:
    """Count, mean, sample sd, min, quartiles, max and adjusted skew of y and ln y."""
    d = _with_log_target(dev, spec)
    y = F.col(spec.target)
    q = F.percentile(y, F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75)))
    return d.agg(F.count(y).cast("bigint").alias("count"), F.avg(y).alias("mean"), F.stddev_samp(y).alias("std"),
                 F.min(y).alias("min"), q.alias("_q"), F.max(y).alias("max"),
                 adjusted_skew(y).alias("skew"), adjusted_skew("_y").alias("log_skew")) \
        .select("count", "mean", "std", "min", F.col("_q")[0].alias("q25"), F.col("_q")[1].alias("median"),
                F.col("_q")[2].alias("q75"), "max", "skew", "log_skew")


def _scales(dev: DataFrame, spec: TableSpec) -> DataFrame:
    """Valid targets in long form: scale 'raw' (y) and 'log' (ln y)."""
    d = dev.where(valid_positive(spec.target)).select(spec.key, spec.target)
    arr = F.array(F.struct(F.lit("raw").alias("scale"), F.col(spec.target).alias("v")),
                  F.struct(F.lit("log").alias("scale"), F.log(F.col(spec.target)).alias("v")))
    return d.select(spec.key, spec.target, F.inline(arr))


def iqr_summary(dev: DataFrame, spec: TableSpec = HOMES, k: float = 1.5) -> DataFrame:
    """Quartile fences (linear interpolation) of y and ln y, and counts strictly outside."""
    s = _scales(dev, spec)
    quartiles = [(*g, *q) for g, (_, q) in quantiles(s, ["scale"], "v", [0.25, 0.75]).items()]
    q = (dev.sparkSession.createDataFrame(quartiles, "scale string, q1 double, q3 double")
         .withColumn("iqr", F.col("q3") - F.col("q1"))
         .withColumn("lower", F.col("q1") - k * F.col("iqr"))
         .withColumn("upper", F.col("q3") + k * F.col("iqr")))
    counts = (s.join(F.broadcast(q), "scale")
              .groupBy("scale").agg(F.count_if(F.col("v") < F.col("lower")).cast("bigint").alias("below"),
                                    F.count_if(F.col("v") > F.col("upper")).cast("bigint").alias("above")))
    return q.join(counts, "scale", "left").select(
        "scale", "q1", "q3", "iqr", "lower", "upper",
        F.coalesce("below", F.lit(0)).cast("bigint").alias("below"),
        F.coalesce("above", F.lit(0)).cast("bigint").alias("above"))


def iqr_outliers(dev: DataFrame, spec: TableSpec = HOMES, k: float = 1.5) -> DataFrame:
    """Rows whose ln y lies strictly outside the log fences, with the side; copies once."""
    fences = iqr_summary(dev, spec, k).where(F.col("scale") == "log").select("lower", "upper")
    d = dev.dropDuplicates().where(valid_positive(spec.target)).withColumn("_y", F.log(F.col(spec.target)))
    side = F.when(F.col("_y") < F.col("lower"), F.lit("low")).when(F.col("_y") > F.col("upper"), F.lit("high"))
    return (d.crossJoin(F.broadcast(fences)).select(spec.key, spec.target, side.alias("side"))
            .where(F.col("side").isNotNull()).orderBy(spec.target, spec.key))


def crosstab_margins(dev: DataFrame, a: str = "SaleType", b: str = "SaleCondition",
                     names: tuple[str, str] = ("sale_type", "sale_condition")) -> DataFrame:
    """Two-way counts with row, column and grand totals ('All'); null keys dropped."""
    d = dev.where(F.col(a).isNotNull() & F.col(b).isNotNull())
    cube = d.cube(a, b).agg(F.count(F.lit(1)).cast("bigint").alias("rows"),
                            F.grouping(a).alias("ga"), F.grouping(b).alias("gb"))
    return cube.select(F.when(F.col("ga") == 1, F.lit("All")).otherwise(F.col(a)).alias(names[0]),
                       F.when(F.col("gb") == 1, F.lit("All")).otherwise(F.col(b)).alias(names[1]),
                       "rows")


def group_summary(dev: DataFrame, spec: TableSpec = HOMES, a: str = "SaleType", b: str = "SaleCondition",
                  names: tuple[str, str] = ("sale_type", "sale_condition")) -> DataFrame:
    """Size, median and mean target per key pair, cheapest median first."""
    d = dev.where(valid_positive(spec.target) & F.col(a).isNotNull() & F.col(b).isNotNull())
    y = F.col(spec.target)
    return (d.groupBy(F.col(a).alias(names[0]), F.col(b).alias(names[1]))
            .agg(F.count(F.lit(1)).cast("bigint").alias("samples"), F.median(y).alias("median_price"),
                 F.avg(y).alias("mean_price"))
            .orderBy("median_price", *names))


def target_correlations(dev: DataFrame, spec: TableSpec = HOMES) -> DataFrame:
    """Pearson r of each numeric feature with ln y (pairwise complete), ranked by |r|."""
    nums = spec.numeric(dev)
    d = _with_log_target(dev, spec)
    wide = d.agg(*[pearson(c, "_y").alias(c) for c in nums])
    long = wide.unpivot([], nums, "feature", "r")
    w = Window.orderBy(F.col("r").isNull(), F.desc(F.abs("r")), "feature")
    return long.select("feature", "r", F.row_number().over(w).cast("int").alias("rank"))


def correlation_matrix(dev: DataFrame, spec: TableSpec = HOMES, top: int = 15,
                       target_name: str = "log_SalePrice") -> DataFrame:
    """Pairwise-complete Pearson matrix of ln y and the ``top`` features most correlated with it."""
    ranked = target_correlations(dev, spec).where(F.col("rank") <= top).orderBy("rank").collect()
    members = [target_name] + [r["feature"] for r in ranked]
    d = _with_log_target(dev, spec).withColumnRenamed("_y", target_name)
    pairs = [(a, b) for i, a in enumerate(members) for b in members[i + 1:]]
    wide = d.agg(*[pearson(a, b).alias(f"{i}") for i, (a, b) in enumerate(pairs)])
    arr = F.array(*chain.from_iterable(
        (F.struct(F.lit(a).alias("a"), F.lit(b).alias("b"), F.col(f"{i}").alias("r")),
         F.struct(F.lit(b).alias("a"), F.lit(a).alias("b"), F.col(f"{i}").alias("r")))
        for i, (a, b) in enumerate(pairs)),
        *[F.struct(F.lit(m).alias("a"), F.lit(m).alias("b"), F.lit(1.0).alias("r")) for m in members])
    return wide.select(F.inline(arr))


def eta_squared(dev: DataFrame, spec: TableSpec = HOMES, missing: str = "Missing") -> DataFrame:
    """Share of ln-y variance explained by each category (null is a level), ranked."""
    cats = spec.categorical(dev)
    d = _with_log_target(dev, spec)
    tot = d.agg(F.count(F.lit(1)).alias("n"), F.avg("_y").alias("mean"), F.var_pop("_y").alias("var"))
    arr = F.array(*[F.struct(F.lit(c).alias("feature"), F.coalesce(F.col(c), F.lit(missing)).alias("level"))
                    for c in cats])
    levels = (d.select("_y", F.inline(arr)).groupBy("feature", "level")
              .agg(F.count(F.lit(1)).alias("ng"), F.avg("_y").alias("mg")))
    per = (levels.crossJoin(F.broadcast(tot))
           .groupBy("feature").agg(F.sum(F.col("ng") * (F.col("mg") - F.col("mean")) ** 2).alias("ssb"),
                                   F.count(F.lit(1)).alias("levels"), F.first("n").alias("n"),
                                   F.first("var").alias("var")))
    sst = F.col("var") * F.col("n")
    eta = F.when(sst > 0, F.col("ssb") / sst).otherwise(F.lit(0.0))
    w = Window.orderBy(F.desc("eta_squared"), "feature")
    return (per.select("feature", eta.alias("eta_squared"), F.col("levels").cast("bigint"))
            .withColumn("rank", F.row_number().over(w).cast("int")))


def cramers_v_matrix(dev: DataFrame, spec: TableSpec = HOMES, missing: str = "Missing") -> DataFrame:
    """Bias-corrected Cramér's V of every unordered pair of categorical features.

    Each value is first replaced by its level number (vocabularies are small
    fitted state), so a contingency cell is one packed ``long``:
    ``((i * p + j) * L + level_i) * L + level_j``.  Each row emits its pairs
    in-row (two position explodes), and one grouped count with partial
    aggregation builds all tables; margins come from windows over the small
    cell table.  chi2 = n * (sum O^2 / (row * col) - 1) needs no empty cells.
    """
    cats = sorted(spec.categorical(dev))
    p = len(cats)
    filled = dev.select(*[F.coalesce(F.col(c), F.lit(missing)).alias(c) for c in cats])
    vocab = fit_category_stats(filled, cats)[1].get(0, {c: [] for c in cats})
    width = max([len(v) for v in vocab.values()] + [1]) + 1
    codes = F.array(*[F.coalesce(position_expr(F.col(c), vocab.get(c, [])), F.lit(0)).cast("long") for c in cats])
    one = filled.select(codes.alias("a"))
    first = one.select(F.posexplode("a").alias("i", "va"), "a")
    rest = F.slice("a", F.col("i") + 2, F.lit(p) - F.col("i") - 1)
    pairs = first.select("i", "va", F.posexplode(rest).alias("k", "vb"))
    j = F.col("i") + 1 + F.col("k")
    key = ((F.col("i").cast("long") * p + j) * width + F.col("va")) * width + F.col("vb")
    cells = pairs.groupBy(key.alias("key")).agg(F.count(F.lit(1)).alias("o"))
    pair = F.floor(F.col("key") / (width * width)).cast("long")
    cells = cells.select(pair.alias("pair"), (F.floor(F.col("key") / width) % width).alias("va"),
                         (F.col("key") % width).alias("vb"), "o")
    row = F.sum("o").over(Window.partitionBy("pair", "va"))
    col = F.sum("o").over(Window.partitionBy("pair", "vb"))
    per = (cells.select("pair", "va", "vb", "o", row.alias("rt"), col.alias("ct"))
           .groupBy("pair").agg(F.sum("o").alias("n"), F.sum(F.col("o") ** 2 / (F.col("rt") * F.col("ct"))).alias("s"),
                                F.count_distinct("va").alias("r"), F.count_distinct("vb").alias("c")))
    n = F.col("n").cast("double")
    chi2 = n * (F.col("s") - 1)
    phi2 = F.greatest(F.lit(0.0), chi2 / n - (F.col("r") - 1) * (F.col("c") - 1) / (n - 1))
    rr = F.col("r") - (F.col("r") - 1) ** 2 / (n - 1)
    cc = F.col("c") - (F.col("c") - 1) ** 2 / (n - 1)
    den = F.least(rr - 1, cc - 1)
    v = F.when((n >= 2) & (den > 0), F.sqrt(phi2 / den)).otherwise(F.lit(0.0))
    # All pairs exist even for an empty input: fill absent pairs with 0.
    names = dev.sparkSession.createDataFrame(
        [(i * p + jj, a, b) for i, a in enumerate(cats) for jj, b in enumerate(cats) if jj > i],
        "pair long, feature_a string, feature_b string")
    got = per.select("pair", v.alias("v"))
    return names.join(got, "pair", "left").select("feature_a", "feature_b", F.coalesce("v", F.lit(0.0)).alias("v"))


def skew_comparison(dev: DataFrame, columns: tuple[str, ...]) -> DataFrame:
    """Adjusted skew of x and of ln(1 + x) (x >= -1 only), nulls and zero share."""
    long = unpivot_columns(dev, [], list(columns), "feature", "x", cast="double")
    lx = F.when(F.col("x") >= -1, F.log1p("x"))
    return (long.groupBy("feature").agg(
        adjusted_skew("x").alias("raw_skew"), adjusted_skew(lx).alias("log1p_skew"),
        F.count_if(F.col("x").isNull()).cast("bigint").alias("missing_count"),
        F.try_divide(100.0 * F.count_if(F.col("x") == 0), F.count(F.lit(1))).alias("zero_share")))


def numeric_profile(dev: DataFrame, spec: TableSpec = HOMES) -> DataFrame:
    """Distinct values, minimum, nulls, zero share and adjusted skew per numeric feature."""
    long = unpivot_columns(dev, [], spec.numeric(dev), "feature", "x", cast="double")
    per = long.groupBy("feature").agg(
        F.count_distinct("x").cast("bigint").alias("distinct_values"), F.min("x").alias("minimum"),
        F.count_if(F.col("x").isNull()).cast("bigint").alias("missing_count"),
        F.try_divide(100.0 * F.count_if(F.col("x") == 0), F.count(F.lit(1))).alias("zero_share"),
        adjusted_skew("x").alias("skew"))
    return per.withColumn("abs_skew", F.abs("skew")).orderBy(F.desc_nulls_last("abs_skew"), "feature")


def histogram(dev: DataFrame, spec: TableSpec = HOMES, bins: int = 30) -> DataFrame:
    """Equal-width bins of y and ln y; the maximum falls in the last bin; empty bins kept."""
    s = _scales(dev, spec)
    rng = s.groupBy("scale").agg(F.min("v").alias("lo"), F.max("v").alias("hi"))
    w = (F.col("hi") - F.col("lo")) / bins
    b0 = F.least(F.lit(bins), F.floor((F.col("v") - F.col("lo")) / w).cast("int") + 1)

    def lower_of(b):
        return F.col("lo") + (b - 1) * w

    b1 = (F.when(F.col("hi") == F.col("lo"), F.lit(1))
          .when(F.col("v") < lower_of(b0), b0 - 1)
          .when((b0 < bins) & (F.col("v") >= lower_of(b0 + 1)), b0 + 1)
          .otherwise(b0))
    counts = (s.join(F.broadcast(rng), "scale").select("scale", b1.alias("bin"))
              .groupBy("scale", "bin").agg(F.count(F.lit(1)).alias("rows")))
    grid = rng.select("scale", "lo", "hi", F.explode(F.sequence(F.lit(1), F.lit(bins))).alias("bin"))
    return (grid.join(counts, ["scale", "bin"], "left")
            .select("scale", F.col("bin").cast("int"), (F.col("lo") + (F.col("bin") - 1) * w).alias("lower"),
                    (F.col("lo") + F.col("bin") * w).alias("upper"),
                    F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows")))


def box_stats(dev: DataFrame, spec: TableSpec = HOMES, by: str = "Neighborhood", k: float = 1.5,
              name: str = "neighborhood") -> DataFrame:
    """Box-plot numbers of ln y per level: quartiles, whiskers within k*IQR, outliers, order by median."""
    d = _with_log_target(dev, spec).where(F.col(by).isNotNull()).select(F.col(by).alias(name), "_y")
    q = (d.groupBy(name).agg(F.count(F.lit(1)).cast("bigint").alias("n"),
                             F.percentile("_y", F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75))).alias("q"))
         .select(name, "n", F.col("q")[0].alias("q1"), F.col("q")[1].alias("median"), F.col("q")[2].alias("q3")))
    lo = F.col("q1") - k * (F.col("q3") - F.col("q1"))
    hi = F.col("q3") + k * (F.col("q3") - F.col("q1"))
    small = broadcast_if_small(q, 100_000)
    whisk = (d.join(small, name).groupBy(name)
             .agg(F.min(F.when(F.col("_y") >= lo, F.col("_y"))).alias("whisker_low"),
                  F.max(F.when(F.col("_y") <= hi, F.col("_y"))).alias("whisker_high"),
                  F.count_if((F.col("_y") < lo) | (F.col("_y") > hi)).cast("bigint").alias("outliers")))
    w = Window.orderBy("median", name)
    return (q.join(whisk, name).select(name, "n", "q1", "median", "q3", "whisker_low", "whisker_high", "outliers")
            .withColumn("order", F.row_number().over(w).cast("int")))


def approx_describe_target(dev: DataFrame, spec: TableSpec = HOMES, accuracy: int = 10000) -> DataFrame:
    """Approximate quartiles and fences of ln y; rank error at most n / accuracy.

    ``percentile_approx`` keeps a mergeable sketch per partition, so the
    work and memory do not grow with the number of rows.
    """
    d = _with_log_target(dev, spec)
    q = F.percentile_approx("_y", [0.25, 0.5, 0.75], accuracy)
    r = d.agg(F.count(F.lit(1)).cast("bigint").alias("count"), q.alias("q"))
    q25, q75 = F.col("q")[0], F.col("q")[2]
    return r.select("count", q25.alias("q25"), F.col("q")[1].alias("median"), q75.alias("q75"),
                    (q25 - 1.5 * (q75 - q25)).alias("lower"), (q75 + 1.5 * (q75 - q25)).alias("upper"))


def price_per_sqft(dev: DataFrame, spec: TableSpec = HOMES, area: str = "GrLivArea",
                   by: tuple[str, str] = ("Neighborhood", "YrSold")) -> DataFrame:
    """Median and quartiles of target per unit of living area, per neighborhood and sale year."""
    d = dev.where(valid_positive(spec.target) & (F.col(area) > 0)).select(
        F.col(by[0]).alias("neighborhood"), F.col(by[1]).cast("int").alias("year"), (F.col(spec.target) / F.col(area)).alias("ppsf"))
    rows = [(*g, n, *q) for g, (n, q) in quantiles(d, ["neighborhood", "year"], "ppsf", [0.5, 0.25, 0.75]).items()]
    return dev.sparkSession.createDataFrame(rows, "neighborhood string, year int, sales bigint, median_ppsf double, q1_ppsf double, q3_ppsf double")

"""Feature transformers: log1p, structural labels, imputation, scaling, encoding.

Fitting is an aggregation over the fit rows; the fitted state (medians,
modes, moments, vocabularies) is a small table per fit group, bounded by
groups x features x levels and never by rows.  It is collected to the
driver and applied as plain column expressions, so transforming a table is
a projection: no join, no shuffle, full code generation.

A *fit group* lets one pass fit many models at once.  For cross-validation
every row is exploded to the k - 1 training sets it belongs to
(``training_groups``), so one grouped aggregate yields every fold's
statistics without leaking the fold's own rows into them.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabreg.spec import STRUCTURAL_RULES, StructuralRule

ALL = 0  # group id of a fit over all rows


def guard_expr(rule: StructuralRule, col=F.col) -> Column:
    """The rule's guard; a comparison with a null number is null (false when coalesced).

    ``col`` resolves a column name, so the guard can read another row's value.
    """
    expr = F.lit(True)
    for name, value in rule.guard:
        expr = expr & (col(name) == F.lit(value))
    return expr


def fill_structural_exprs(rules=STRUCTURAL_RULES, col=F.col) -> dict[str, Column]:
    """Per rule column: the null replaced by the label where the guard holds."""
    out = {}
    for rule in rules:
        if rule.label is None:
            continue
        for c in rule.columns:
            out[c] = F.when(col(c).isNull() & F.coalesce(guard_expr(rule, col), F.lit(False)),
                            F.lit(rule.label)).otherwise(col(c))
    return out


def fill_structural(df: DataFrame, rules=STRUCTURAL_RULES) -> DataFrame:
    """Label a null as an absent object only where the guard holds; other values stay."""
    repl = {c: e for c, e in fill_structural_exprs(rules).items() if c in df.columns}
    return df.withColumns(repl) if repl else df


def log1p_exprs(columns, col=F.col) -> dict[str, Column]:
    """ln(1 + x) per column; nulls pass; a negative value fails the job."""
    return {c: F.when(col(c) < 0, F.raise_error(F.concat(F.lit(f"negative value in {c}: "),
                                                         col(c).cast("string"))))
            .otherwise(F.log1p(col(c))) for c in columns}


def log1p_columns(df: DataFrame, columns) -> DataFrame:
    """ln(1 + x) of the columns; nulls pass; a negative value fails the job.

    An absent column is an error, not a silent no-op.
    """
    missing = [c for c in columns if c not in df.columns]
    if missing:
        raise ValueError(f"log1p columns not in table: {missing}")
    return df.withColumns(log1p_exprs(columns))


def training_groups(df: DataFrame, fold: str = "fold", n_folds: int = 5, name: str = "_g") -> DataFrame:
    """Each row once per fold whose training set holds it (every fold but its own)."""
    others = F.filter(F.sequence(F.lit(1), F.lit(n_folds)), lambda k: k != F.col(fold))
    return df.withColumn(name, F.explode(others))


def _groups(df: DataFrame, group: str | None) -> tuple[DataFrame, str]:
    if group is None:
        return df.withColumn("_g", F.lit(ALL)), "_g"
    return df, group


def fit_medians(df: DataFrame, columns, group: str | None = None) -> dict[int, dict[str, float]]:
    """Median of each column's non-null values per group; 0 for an all-null column.

    ``median`` is exact (mean of the two middle values for an even count);
    its partial aggregate keeps a value-to-count map, so repeated values
    cost nothing.
    """
    columns = list(columns)
    if not columns:
        return {}
    d, g = _groups(df, group)
    rows = d.groupBy(g).agg(*[F.median(F.col(c)).alias(c) for c in columns]).collect()
    return {r[g]: {c: (0.0 if r[c] is None else float(r[c])) for c in columns} for r in rows}


def fit_modes(df: DataFrame, columns, group: str | None = None) -> dict[int, dict[str, str | None]]:
    """Most frequent non-null value per column and group; ties go to the smallest value."""
    columns = list(columns)
    if not columns:
        return {}
    d, g = _groups(df, group)
    long = d.select(g, F.inline(F.array(*[F.struct(F.lit(c).alias("f"), F.col(c).alias("v")) for c in columns])))
    counts = long.where(F.col("v").isNotNull()).groupBy(g, "f", "v").agg(F.count(F.lit(1)).alias("n"))
    best = counts.groupBy(g, "f").agg(F.min(F.struct((-F.col("n")).alias("neg"), F.col("v").alias("v"))).alias("m"))
    out: dict[int, dict[str, str | None]] = {}
    for r in best.collect():
        out.setdefault(r[g], {c: None for c in columns})[r["f"]] = r["m"]["v"]
    return out


def fit_moments(df: DataFrame, columns, medians: dict[int, dict[str, float]], group: str | None = None
                ) -> dict[int, dict[str, tuple[float, float]]]:
    """Mean and population sd of median-imputed columns per group (sd 0 counts as 1)."""
    columns = list(columns)
    if not columns:
        return {}
    d, g = _groups(df, group)
    filled = {c: F.coalesce(F.col(c), _by_group(g, {k: v[c] for k, v in medians.items()})) for c in columns}
    aggs = []
    for c in columns:
        aggs += [F.avg(filled[c]).alias(f"m_{c}"), F.stddev_pop(filled[c]).alias(f"s_{c}")]
    out = {}
    for r in d.groupBy(g).agg(*aggs).collect():
        out[r[g]] = {c: (float(r[f"m_{c}"] or 0.0), float(r[f"s_{c}"]) if r[f"s_{c}"] else 1.0) for c in columns}
    return out


def fit_vocabulary(df: DataFrame, columns, group: str | None = None, skip: tuple[str, ...] = ()
                   ) -> dict[int, dict[str, list[str]]]:
    """Sorted (code-point order) distinct non-null values per column and group."""
    columns = list(columns)
    if not columns:
        return {}
    d, g = _groups(df, group)
    long = d.select(g, F.inline(F.array(*[F.struct(F.lit(c).alias("f"), F.col(c).alias("v")) for c in columns])))
    cond = F.col("v").isNotNull()
    if skip:
        cond = cond & ~F.col("v").isin(*skip)
    levels = long.where(cond).groupBy(g, "f").agg(F.sort_array(F.collect_set("v")).alias("levels"))
    out: dict[int, dict[str, list[str]]] = {}
    for r in levels.collect():
        out.setdefault(r[g], {c: [] for c in columns})[r["f"]] = list(r["levels"])
    return out


def _by_group(group: str, values: dict[int, object]) -> Column:
    """A per-group constant: the value of the row's group."""
    items = sorted(values.items())
    if len(items) == 1:
        return F.lit(items[0][1])
    expr = None
    for k, v in items:
        expr = (F.when(F.col(group) == k, F.lit(v)) if expr is None else expr.when(F.col(group) == k, F.lit(v)))
    return expr


def position_expr(col: Column, levels: list[str], start: int = 1) -> Column:
    """1-based position of the value among ``levels``; null when absent or null."""
    if not levels:
        return F.lit(None).cast("int")
    m = F.create_map(*[x for i, lvl in enumerate(levels) for x in (F.lit(lvl), F.lit(i + start))])
    return F.when(col.isNotNull(), F.try_element_at(m, col)).cast("int")


@dataclass
class LinearRecipe:
    """The linear recipe fitted on one group of rows.

    log1p on the skewed areas, structural labels, median fill and
    population z-score for numbers, mode fill and one-hot without the first
    sorted level for categories.  ``slots`` names the design columns.
    """

    numeric: list[str]
    categorical: list[str]
    log1p: list[str]
    medians: dict[str, float]
    moments: dict[str, tuple[float, float]]
    modes: dict[str, str | None]
    vocab: dict[str, list[str]]
    rules: tuple = STRUCTURAL_RULES
    drop_first: bool = True
    slots: list[tuple[str, str, str | None]] = field(default_factory=list)

    def __post_init__(self):
        self.slots = [(f"numerical__{c}", c, None) for c in self.numeric]
        for c in self.categorical:
            levels = self.vocab.get(c, [])
            kept = levels[1:] if self.drop_first else levels
            self.slots += [(f"categorical__{c}_{lvl}", c, lvl) for lvl in kept]

    def prepare(self, df: DataFrame) -> DataFrame:
        """Row-wise steps before statistics: log1p, then structural labels."""
        return fill_structural(log1p_columns(df, [c for c in self.log1p if c in df.columns]), self.rules)

    def columns(self, raw: bool = False) -> list[Column]:
        """Design columns in slot order, over a prepared row (or a raw one with ``raw``)."""
        src = {**log1p_exprs(self.log1p), **fill_structural_exprs(self.rules)} if raw else {}
        out = []
        for c in self.numeric:
            mean, sd = self.moments[c]
            x = F.coalesce(src.get(c, F.col(c)).cast("double"), F.lit(self.medians[c]))
            out.append((x - F.lit(mean)) / F.lit(sd if sd else 1.0))
        for c in self.categorical:
            v = F.coalesce(src.get(c, F.col(c)), F.lit(self.modes.get(c)))
            levels = self.vocab.get(c, [])
            kept = levels[1:] if self.drop_first else levels
            out += [F.coalesce((v == F.lit(lvl)).cast("double"), F.lit(0.0)) for lvl in kept]
        return out

    def columns_raw(self) -> list[Column]:
        """Design columns as expressions over a raw row (log1p and labels inline)."""
        return self.columns(raw=True)

    def prepared_columns(self) -> list[Column]:
        """Each used source column once, fully prepared: log1p, labels, then median or mode fill."""
        src = {**log1p_exprs(self.log1p), **fill_structural_exprs(self.rules)}
        out = [F.coalesce(src.get(c, F.col(c)).cast("double"), F.lit(self.medians[c])).alias(c) for c in self.numeric]
        out += [F.coalesce(src.get(c, F.col(c)), F.lit(self.modes.get(c))).alias(c) for c in self.categorical]
        return out

    def design_from_prepared(self) -> list[Column]:
        """Design columns over the output of ``prepared_columns`` (small expressions only)."""
        out = []
        for c in self.numeric:
            mean, sd = self.moments[c]
            out.append((F.col(c) - F.lit(mean)) / F.lit(sd if sd else 1.0))
        for c in self.categorical:
            levels = self.vocab.get(c, [])
            kept = levels[1:] if self.drop_first else levels
            out += [F.coalesce((F.col(c) == F.lit(lvl)).cast("double"), F.lit(0.0)) for lvl in kept]
        return out

    def design_array(self, df: DataFrame, keep: list[str], name: str = "_x") -> DataFrame:
        """``keep`` columns and the design as ``array<double>``, in two narrow projections."""
        prepared = df.select(*keep, *self.prepared_columns())
        arr = F.array(*self.design_from_prepared()) if self.slots else F.array().cast("array<double>")
        return prepared.select(*keep, arr.alias(name))

    def design(self, df: DataFrame, keep: list[str], name: str = "features") -> DataFrame:
        """``keep`` columns plus the design vector (after ``prepare``)."""
        from pyspark.ml.functions import array_to_vector
        p = self.prepare(df)
        cols = self.columns()
        vec = array_to_vector(F.array(*cols)) if cols else array_to_vector(F.array().cast("array<double>"))
        return p.select(*keep, vec.alias(name))


def fit_numeric_stats(df: DataFrame, columns, group: str | None = None
                      ) -> tuple[dict[int, dict[str, float]], dict[int, dict[str, tuple[float, float]]]]:
    """Medians, and mean and population sd after median imputation, in one pass.

    The imputed moments follow from the non-null ones exactly: the n0 filled
    values all equal the median m, so mean = (n1 mean1 + n0 m) / n and
    M2 = M2_1 + n1 n0 / n * (mean1 - m)^2 (the parallel-variance merge).
    """
    columns = list(columns)
    if not columns:
        return {}, {}
    d, g = _groups(df, group)
    aggs = [F.count(F.lit(1)).alias("_n")]
    for c in columns:
        aggs += [F.median(F.col(c)).alias(f"md_{c}"), F.count(F.col(c)).alias(f"n_{c}"),
                 F.avg(F.col(c)).alias(f"m_{c}"), F.var_pop(F.col(c)).alias(f"v_{c}")]
    medians, moments = {}, {}
    for r in d.groupBy(g).agg(*aggs).collect():
        n = r["_n"]
        med, mom = {}, {}
        for c in columns:
            m = 0.0 if r[f"md_{c}"] is None else float(r[f"md_{c}"])
            n1 = r[f"n_{c}"] or 0
            n0 = n - n1
            if n1 == 0:
                mean, var = m, 0.0
            else:
                m1, v1 = float(r[f"m_{c}"]), float(r[f"v_{c}"] or 0.0)
                mean = (n1 * m1 + n0 * m) / n
                var = (n1 * v1 + n1 * n0 / n * (m1 - m) ** 2) / n
            sd = var ** 0.5
            med[c] = m
            mom[c] = (mean, sd if sd > 0 else 1.0)
        medians[r[g]], moments[r[g]] = med, mom
    return medians, moments


def fit_category_stats(df: DataFrame, columns, group: str | None = None
                       ) -> tuple[dict[int, dict[str, str | None]], dict[int, dict[str, list[str]]]]:
    """Modes (ties to the smallest) and sorted vocabularies from one grouped count.

    The counts table is bounded by groups x columns x levels.
    """
    columns = list(columns)
    if not columns:
        return {}, {}
    d, g = _groups(df, group)
    long = d.select(g, F.inline(F.array(*[F.struct(F.lit(c).alias("f"), F.col(c).alias("v")) for c in columns])))
    counts = long.where(F.col("v").isNotNull()).groupBy(g, "f", "v").agg(F.count(F.lit(1)).alias("n")).collect()
    modes: dict[int, dict[str, str | None]] = {}
    vocab: dict[int, dict[str, list[str]]] = {}
    best: dict[tuple, tuple] = {}
    for r in counts:
        gk, f, v, n = r[g], r["f"], r["v"], r["n"]
        vocab.setdefault(gk, {c: [] for c in columns})[f].append(v)
        key = (gk, f)
        if key not in best or (-n, v) < best[key]:
            best[key] = (-n, v)
    for gk, per in vocab.items():
        for c in per:
            per[c].sort()
        modes[gk] = {c: best[(gk, c)][1] if (gk, c) in best else None for c in columns}
    return modes, vocab


def fit_linear_recipes(df: DataFrame, numeric, categorical, log1p, group: str | None = None,
                       rules=STRUCTURAL_RULES, drop_first: bool = True) -> dict[int, LinearRecipe]:
    """Fit the linear recipe once per group in two aggregation jobs."""
    numeric, categorical = list(numeric), list(categorical)
    prepared = fill_structural(log1p_columns(df, [c for c in log1p if c in df.columns]), rules)
    prepared = prepared.select(*([group] if group else []), *numeric, *categorical)
    medians, moments = fit_numeric_stats(prepared, numeric, group)
    modes, vocab = fit_category_stats(prepared, categorical, group)
    groups = sorted(set(medians) | set(modes) | set(vocab))
    out = {}
    for g in groups:
        out[g] = LinearRecipe(numeric, categorical, list(log1p),
                              medians.get(g, {c: 0.0 for c in numeric}),
                              moments.get(g, {c: (0.0, 1.0) for c in numeric}),
                              modes.get(g, {c: None for c in categorical}),
                              vocab.get(g, {c: [] for c in categorical}), rules, drop_first)
    return out

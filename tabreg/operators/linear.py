"""Linear learners (OLS, ridge, lasso, elastic net) fitted from Gram matrices.

The data pass is one scan: each task multiplies its Arrow batch of design
rows into a partial ``A'A`` with ``A = [1, x, y]`` (NumPy inside the task),
and Spark sums the partials per fit group.  Only the (p + 2)^2 matrix of
each group reaches the driver, where the small penalised least-squares
problem is solved exactly (pseudo-inverse, linear solve or coordinate
descent).  This is the normal-equation strategy of MLlib's
``WeightedLeastSquares``, kept here so that rank-deficient designs give
the minimum-norm solution and the L1 problems converge to a tight
tolerance.

Scoring needs no vectors: a fitted model is the sum
``b + sum_j w_j * design_j`` over the raw columns, and for a category the
sum over its indicators collapses to a lookup of the level's weight.
``score_models`` scores tables, ``predict_expr`` is the same as an expression.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, StructField, StructType

from tabreg.operators.features import LinearRecipe, fill_structural_exprs, log1p_exprs


@dataclass(frozen=True)
class Penalty:
    """Objective ``SSE / (2n) * scale + l1 * |w|_1 + l2 * |w|^2`` (intercept free).

    ``ridge_sse`` switches to the ``SSE + l2 * |w|^2`` form.
    """

    kind: str = "ols"
    l1: float = 0.0
    l2: float = 0.0

    @staticmethod
    def ols() -> "Penalty":
        return Penalty("ols")

    @staticmethod
    def ridge(alpha: float) -> "Penalty":
        """Minimise SSE + alpha * |w|^2."""
        return Penalty("ridge", 0.0, alpha)

    @staticmethod
    def lasso(alpha: float) -> "Penalty":
        """Minimise SSE / 2n + alpha * |w|_1."""
        return Penalty("enet", alpha, 0.0)

    @staticmethod
    def elastic_net(alpha: float, l1_ratio: float) -> "Penalty":
        """Minimise SSE / 2n + alpha * l1_ratio * |w|_1 + alpha * (1 - l1_ratio) / 2 * |w|^2."""
        return Penalty("enet", alpha * l1_ratio, alpha * (1 - l1_ratio) / 2)


@dataclass
class GramStats:
    """Sufficient statistics of ``[1, x, y]`` for one fit group."""

    n: float
    gram: np.ndarray  # (p + 2) x (p + 2)

    @property
    def p(self) -> int:
        return self.gram.shape[0] - 2

    def centered(self):
        g = self.gram
        p = self.p
        n = g[0, 0]
        sx, sy = g[0, 1:p + 1], g[0, p + 1]
        xx, xy, yy = g[1:p + 1, 1:p + 1], g[1:p + 1, p + 1], g[p + 1, p + 1]
        mx, my = sx / n, sy / n
        return n, mx, my, xx - np.outer(sx, mx), xy - sx * my, yy - sy * my


def gram_by_group(df: DataFrame, group: str, y: str, x: str) -> dict[int, GramStats]:
    """Per-group Gram matrix of ``[1, x, y]`` in one pass over ``df``.

    ``x`` is an ``array<double>`` column whose length is fixed within a
    group.  Each task folds its batches into one partial matrix per group;
    the partials are summed by a vector aggregate.
    """
    from pyspark.ml.functions import array_to_vector
    from pyspark.ml.stat import Summarizer

    def partial(batches):
        acc: dict[int, np.ndarray] = {}
        for pdf in batches:
            for g, part in pdf.groupby("g"):
                xs = np.stack(part["x"].to_numpy()) if len(part) else np.zeros((0, 0))
                a = np.column_stack([np.ones(len(part)), xs, part["y"].to_numpy(dtype=float)])
                m = a.T @ a
                acc[g] = acc[g] + m if g in acc else m
        if acc:
            yield pd.DataFrame({"g": list(acc), "m": [m.ravel() for m in acc.values()]})

    src = df.select(F.col(group).cast("int").alias("g"), F.col(y).cast("double").alias("y"),
                    F.col(x).alias("x"))
    parts = src.mapInPandas(partial, "g int, m array<double>")
    sums = parts.groupBy("g").agg(Summarizer.sum(array_to_vector("m")).alias("s")).collect()
    out = {}
    for r in sums:
        flat = np.asarray(r["s"].toArray())
        k = int(round(np.sqrt(len(flat))))
        m = flat.reshape(k, k)
        out[r["g"]] = GramStats(m[0, 0], m)
    return out


def _pinv_solve(a: np.ndarray, b: np.ndarray, rtol: float = 1e-10) -> np.ndarray:
    vals, vecs = np.linalg.eigh(a)
    keep = vals > rtol * max(vals.max(initial=0.0), 1e-300)
    inv = np.where(keep, 1.0 / np.where(keep, vals, 1.0), 0.0)
    return vecs @ (inv * (vecs.T @ b))


def _settled(w: np.ndarray, a: np.ndarray, b: np.ndarray, l1: float, slack: float = 1e-12) -> np.ndarray | None:
    """The exact minimum of w'aw/2 - b'w + l1 |w|_1 if it has the signs of ``w``, else None."""
    on = np.flatnonzero(w)
    sign = np.sign(w[on])
    inner = a[np.ix_(on, on)]
    out = w.copy()
    out[on] += np.linalg.lstsq(inner, b[on] - l1 * sign - inner @ w[on], rcond=1e-12)[0]
    slope = b - a @ out
    fits = (np.sign(out[on]) == sign).all() and np.abs(slope[on] - l1 * sign).max(initial=0.0) <= slack
    return out if fits and np.abs(slope).max(initial=0.0) <= l1 + slack else None


def coordinate_descent(gc: np.ndarray, c: np.ndarray, n: float, l1: float, l2: float,
                       tol: float = 1e-13, max_sweeps: int = 200_000) -> tuple[np.ndarray, bool]:
    """Minimises w'Gw/2n - c'w/n + l1 |w|_1 + l2 |w|^2 by cyclic coordinate descent.

    Works on the centred Gram matrix only (covariance updates).  Once the
    signs have settled, one linear solve finishes the descent.  Returns the
    weights and whether they are the minimum or the largest update fell
    below ``tol``.
    """
    p = len(c)
    w = np.zeros(p)
    diag = np.diag(gc) / n + 2 * l2
    grad = c / n - gc @ w / n  # c/n - G w / n, kept up to date
    for sweep in range(1, max_sweeps + 1):
        biggest = 0.0
        for j in range(p):
            if diag[j] <= 0:
                continue
            rho = grad[j] + gc[j, j] / n * w[j]
            new = np.sign(rho) * max(abs(rho) - l1, 0.0) / diag[j]
            d = new - w[j]
            if d != 0.0:
                grad -= gc[:, j] * (d / n)
                w[j] = new
                biggest = max(biggest, abs(d))
        if biggest < tol:
            return w, True
        if sweep % 10 == 0 and (found := _settled(w, gc / n + 2 * l2 * np.eye(p), c / n, l1)) is not None:
            return found, True
    return w, False


def solve(stats: GramStats, penalty: Penalty) -> tuple[float, np.ndarray, bool]:
    """Intercept, weights and convergence flag of the penalised fit."""
    n, mx, my, gc, c, _ = stats.centered()
    p = len(c)
    if p == 0:
        return float(my), np.zeros(0), True
    converged = True
    if penalty.kind == "ols":
        w = _pinv_solve(gc, c)
    elif penalty.kind == "ridge":
        w = np.linalg.solve(gc + penalty.l2 * np.eye(p), c)
    else:
        w, converged = coordinate_descent(gc, c, n, penalty.l1, penalty.l2)
    return float(my - mx @ w), w, converged


@dataclass
class LinearModel:
    """A fitted recipe and its coefficients; scores as a column expression."""

    recipe: LinearRecipe
    intercept: float
    weights: np.ndarray
    converged: bool = True
    design_means: np.ndarray | None = None

    def coefficients(self) -> list[tuple[str, str, str | None, float]]:
        return [(enc, src, lvl, float(w)) for (enc, src, lvl), w in zip(self.recipe.slots, self.weights)]

    def contributions(self, col=F.col, only: set[str] | None = None) -> dict[str, Column]:
        """Each source column's additive share of the score (the intercept excluded).

        ``col`` resolves column names; a structural label reads its guard
        columns through it too.  ``only`` limits the columns built.
        """
        r = self.recipe
        raw = {**log1p_exprs(r.log1p, col), **fill_structural_exprs(r.rules, col)}
        out: dict[str, Column] = {}
        i = 0
        for c in r.numeric:
            mean, sd = r.moments[c]
            w = float(self.weights[i])
            i += 1
            if w != 0.0 and (only is None or c in only):
                x = F.coalesce(raw.get(c, col(c)).cast("double"), F.lit(r.medians[c]))
                out[c] = F.lit(w / (sd if sd else 1.0)) * (x - F.lit(mean))
        for c in r.categorical:
            levels = r.vocab.get(c, [])
            kept = levels[1:] if r.drop_first else levels
            ws = self.weights[i:i + len(kept)]
            i += len(kept)
            nz = [(lvl, float(w)) for lvl, w in zip(kept, ws) if w != 0.0]
            if not nz or (only is not None and c not in only):
                continue
            v = F.coalesce(raw.get(c, col(c)), F.lit(r.modes.get(c)))
            m = F.create_map(*[t for lvl, w in nz for t in (F.lit(lvl), F.lit(w))])
            out[c] = F.coalesce(F.try_element_at(m, v), F.lit(0.0))
        return out

    def share(self, column: str, values: pa.Array) -> np.ndarray:
        """A source column's share of the score for a batch of its values, which are logarithms or labelled already."""
        r, first = self.recipe, [src for _, src, _ in self.recipe.slots].index(column) if column in self.nonzero_sources() else None
        if first is None:
            return np.zeros(len(values))
        if column in r.numeric:
            mean, sd = r.moments[column]
            return self.weights[first] / (sd if sd else 1.0) * (pc.fill_null(values, r.medians[column]).to_numpy(zero_copy_only=False) - mean)
        coded = pc.dictionary_encode(values)
        weights = {lvl: w for (_, src, lvl), w in zip(r.slots, self.weights) if src == column}
        by_level = np.array([weights.get(level, 0.0) for level in [*coded.dictionary.to_pylist(), r.modes.get(column)]])
        return by_level[pc.fill_null(coded.indices, len(coded.dictionary)).to_numpy(zero_copy_only=False)]

    def nonzero_sources(self) -> set[str]:
        """Source columns with at least one non-zero weight."""
        return {src for (_, src, _), w in zip(self.recipe.slots, self.weights) if w != 0.0}

    def inputs_of(self, column: str) -> set[str]:
        """Source columns whose contribution reads ``column`` (itself, or as a guard)."""
        used = {c for c in [*self.recipe.numeric, *self.recipe.categorical]}
        out = {column} & used
        for rule in self.recipe.rules:
            if rule.label is not None and column in {g for g, _ in rule.guard}:
                out |= set(rule.columns) & used
        return out

    def predict_expr(self, col=F.col) -> Column:
        """b + x.w over the raw columns of a row (log1p and labels applied inline)."""
        expr = F.lit(self.intercept)
        for e in self.contributions(col).values():
            expr = expr + e
        return expr


def score_models(rows: DataFrame, models: list[LinearModel], keep: list[str]) -> DataFrame:
    """``keep`` and ``predictions``: what each of ``models``, all of one kind of recipe, predicts for a row.

    The same sums as those of ``predict_expr``, taken over batches of rows: a column is read once for all models, and
    whatever uses a prediction several times doesn't repeat it.
    """
    r = models[0].recipe
    raw = {**log1p_exprs(r.log1p), **fill_structural_exprs(r.rules)}
    source = {c: f"_source_{i}" for i, c in enumerate([*r.numeric, *r.categorical])}
    weights = [{(src, lvl): w for _, src, lvl, w in m.coefficients() if w != 0.0} for m in models]
    used = [{src for src, _ in found} for found in weights]

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = np.repeat([[m.intercept] for m in models], batch.num_rows, axis=1).astype(float)
            for c in r.numeric:
                x, null = pc.fill_null(batch[source[c]], 0.0).to_numpy(), pc.is_null(batch[source[c]]).to_numpy(zero_copy_only=False)
                for total, m, w, sources in zip(out, models, weights, used):
                    if c in sources:
                        mean, sd = m.recipe.moments[c]
                        total += w[c, None] / (sd if sd else 1.0) * (np.where(null, m.recipe.medians[c], x) - mean)
            for c in r.categorical:
                coded = pc.dictionary_encode(batch[source[c]])
                place, levels = pc.fill_null(coded.indices, len(coded.dictionary)).to_numpy(), coded.dictionary.to_pylist()
                for total, m, w, sources in zip(out, models, weights, used):
                    if c in sources:
                        total += np.array([w.get((c, level), 0.0) for level in [*levels, m.recipe.modes.get(c)]])[place]
            lists = pa.ListArray.from_arrays(np.arange(batch.num_rows + 1, dtype=np.int32) * len(models), out.T.ravel())
            yield pa.record_batch([*(batch[c] for c in keep), lists], names=[*keep, "predictions"])

    columns = [raw.get(c, F.col(c)).cast("double" if c in r.numeric else "string").alias(name) for c, name in source.items()]
    schema = StructType([*(rows.schema[c] for c in keep), StructField("predictions", ArrayType(DoubleType()))])
    return rows.select(*keep, *columns).mapInArrow(predict, schema)


def _design(batch: pa.RecordBatch, r: LinearRecipe, source: dict[str, str]) -> np.ndarray:
    """The design of a recipe, in slot order, from columns that ``source`` names."""
    columns = []
    for c in r.numeric:
        mean, sd = r.moments[c]
        columns.append((pc.fill_null(batch[source[c]], r.medians[c]).to_numpy() - mean) / (sd if sd else 1.0))
    for c in r.categorical:
        levels, mode = r.vocab.get(c, []), r.modes.get(c)
        place = pc.fill_null(pc.index_in(batch[source[c]], pa.array(levels, pa.string())), -1).to_numpy()
        if mode is not None:
            place = np.where(pc.is_null(batch[source[c]]).to_numpy(zero_copy_only=False), levels.index(mode), place)
        columns += [(place == i).astype(float) for i in range(int(r.drop_first), len(levels))]
    return np.array(columns).reshape(len(columns), batch.num_rows).T


def map_designs(rows: DataFrame, recipes: dict[int, LinearRecipe], keep: list[str], fold: str, finish: Callable[[int, np.ndarray], list], names: list[str]) -> DataFrame:
    """``keep`` and the arrays ``names`` that ``finish`` makes of a fold and the design of its rows, in one pass.

    Each row is encoded by the recipe of its own fold; folds without a recipe are left out. Arrays may be masked.
    """
    r = next(iter(recipes.values()))
    raw = {**log1p_exprs(r.log1p), **fill_structural_exprs(r.rules)}
    source = {c: f"_source_{i}" for i, c in enumerate([*r.numeric, *r.categorical])}

    def lists(x: np.ndarray) -> pa.ListArray:
        offsets = pa.array(np.arange(len(x) + 1, dtype=np.int32) * x.shape[1])
        mask = np.ma.getmaskarray(x).ravel() if np.ma.isMaskedArray(x) else None
        return pa.ListArray.from_arrays(offsets, pa.array(np.ma.getdata(x).ravel(), mask=mask))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k, recipe in recipes.items():
                part = batch.filter(pc.equal(batch["_own"], k))
                if part.num_rows:
                    yield pa.record_batch([*(part[c] for c in keep), *map(lists, finish(k, _design(part, recipe, source)))], names=[*keep, *names])

    columns = [raw.get(c, F.col(c)).cast("double" if c in r.numeric else "string").alias(name) for c, name in source.items()]
    schema = StructType([*(rows.schema[c] for c in keep), *(StructField(name, ArrayType(DoubleType())) for name in names)])
    return rows.select(*keep, F.col(fold).cast("int").alias("_own"), *columns).mapInArrow(run, schema)


def fit_by_group(rows: DataFrame, recipes: dict[int, LinearRecipe], penalties: list[Penalty],
                 group: str, target_log: str) -> dict[tuple[int, Penalty], LinearModel]:
    """Fits every penalty on every group's design from one Gram pass.

    Each group's design is its own projection (a union of per-group
    selects), which keeps every generated code unit small.
    """
    parts = None
    for g, rec in sorted(recipes.items()):
        part = rec.design_array(rows.where(F.col(group) == g), [group, target_log])
        parts = part if parts is None else parts.unionByName(part)
    grams = gram_by_group(parts, group, target_log, "_x")
    out = {}
    for g, stats in grams.items():
        for pen in penalties:
            b, w, ok = solve(stats, pen)
            means = stats.gram[0, 1:stats.p + 1] / stats.n
            out[(g, pen)] = LinearModel(recipes[g], b, w, ok, means)
    return out

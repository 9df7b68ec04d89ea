"""Penalties scored under many fold assignments from one pass over the rows.

A row's encoding here knows nothing of folds: numbers with null as 0, a flag for each null, and an indicator for
each level. Spark sums the products of its columns once per assignment and fold. The sums of a training set are
all sums less those of its own fold, and median fill, scaling, mode fill and the choice of levels are linear in
this encoding, so they are applied to the sums. The squared error of a fold is a quadratic form of the fold's
sums: no penalty and no fold seed needs another look at the rows.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabreg.operators.features import LinearRecipe, fill_structural, log1p_columns
from tabreg.operators.linear import GramStats, LinearModel, Penalty, solve
from tabreg.spec import LINEAR, LOG1P_COLUMNS, N_FOLDS, TableSpec


#: Rows whose values a task counts at once.
COUNTED_ROWS = 100_000
COUNTS = ["j", "v", "level", "k", "n"]


@dataclass(frozen=True)
class FoldScore:
    """One penalty on one held-out fold of one fold assignment."""

    assignment: int
    fold: int
    penalty: Penalty
    rows: int
    squared_error: float
    nonzero: int
    converged: bool = True


def _encode(batch: pa.RecordBatch, numeric: list[str], levels: dict[str, list[str]]) -> np.ndarray:
    """``[1, numbers, null flags, levels and a null flag of each category, y]`` of every row."""
    n, p = batch.num_rows, len(numeric)
    z = np.zeros((n, 2 + 2 * p + sum(len(v) + 1 for v in levels.values())))
    z[:, 0], z[:, -1] = 1.0, batch["_y"].to_numpy()
    for j, c in enumerate(numeric, 1):
        z[:, j] = pc.fill_null(batch[c], 0.0).to_numpy()
        z[:, j + p] = pc.is_null(batch[c]).to_numpy(zero_copy_only=False)
    at = 1 + 2 * p
    for c, known in levels.items():
        place = pc.fill_null(pc.index_in(batch[c], pa.array(known, pa.string())), len(known))
        z[np.arange(n), at + place.to_numpy()] = 1.0
        at += len(known) + 1
    return z


def _moments(sums: np.ndarray, medians: dict[str, float], numeric: list[str]) -> dict[str, tuple[float, float]]:
    """Mean and population sd of the numbers after median fill; 1 for a number without variance."""
    n, p, out = sums[0, 0], len(numeric), {}
    for j, c in enumerate(numeric, 1):
        m, nulls = medians[c], sums[0, j + p]
        mean = (sums[0, j] + m * nulls) / n
        var = (sums[j, j] + m * m * nulls) / n - mean * mean
        out[c] = (float(mean), float(var ** 0.5) if var > 1e-12 * mean * mean else 1.0)
    return out


def fold_recipe(sums: np.ndarray, medians: dict[str, float], numeric: list[str], levels: dict[str, list[str]]) -> np.ndarray:
    """The linear recipe of a training set with these ``sums``: encoded columns to ``[1, design, y]``."""
    p = len(numeric)
    unit, columns = np.eye(len(sums)), []
    for j, (c, (mean, sd)) in enumerate(_moments(sums, medians, numeric).items(), 1):
        columns.append((unit[j] + medians[c] * unit[j + p] - mean * unit[0]) / sd)
    at = 1 + 2 * p
    for known in levels.values():
        counts = sums[0, at : at + len(known)]
        mode = int(np.argmax(counts)) if len(known) else 0
        columns += [unit[at + i] + (unit[at + len(known)] if i == mode else 0.0) for i in np.flatnonzero(counts > 0)[1:]]
        at += len(known) + 1
    return np.column_stack([unit[0], *columns, unit[-1]])


def design_sources(sums: np.ndarray, numeric: list[str], levels: dict[str, list[str]]) -> np.ndarray:
    """For each design column of a training set's recipe, the place of its source among numbers, then categories."""
    sources, at = list(range(len(numeric))), 1 + 2 * len(numeric)
    for j, known in enumerate(levels.values(), len(numeric)):
        sources += [j] * max(0, np.count_nonzero(sums[0, at : at + len(known)] > 0) - 1)
        at += len(known) + 1
    return np.array(sources, int)


def sum_products(prepared: DataFrame, numeric: list[str], levels: dict[str, list[str]], n_folds: int) -> dict[int, np.ndarray]:
    """Summed products of the encoded columns, by assignment times ``n_folds`` plus fold.

    ``_folds`` holds a row's fold under each assignment.
    """

    def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: dict[int, np.ndarray] = {}
        for batch in batches:
            if not batch.num_rows:
                continue
            z = _encode(batch, numeric, levels)
            own = batch["_folds"].flatten().to_numpy().reshape(len(z), -1)
            for i in range(own.shape[1]):
                for k in np.unique(own[:, i]):
                    part = z[own[:, i] == k]
                    g = i * n_folds + int(k)
                    total[g] = total.get(g, 0.0) + part.T @ part
        for g, m in total.items():
            offsets = np.arange(0, m.size + 1, len(m), dtype=np.int32)
            yield pa.record_batch([pa.array(np.full(len(m), g, np.int32)), pa.array(np.arange(len(m), dtype=np.int32)),
                                   pa.ListArray.from_arrays(pa.array(offsets), pa.array(m.ravel()))], names=["g", "line", "m"])

    # Lines are summed apart, so that no task receives whole matrices of all others.
    lines = (prepared.mapInArrow(products, "g int, line int, m array<double>").groupBy("g", "line")
             .agg(vector_to_array(Summarizer.sum(array_to_vector("m"))).alias("m")).toArrow().sort_by([("g", "ascending"), ("line", "ascending")]))
    if not lines.num_rows:
        return {}
    size = len(lines["m"][0])
    matrices = lines["m"].combine_chunks().flatten().to_numpy().reshape(-1, size, size).copy()
    flags = np.r_[0, 1 + len(numeric) : size - 1]
    matrices[:, flags[:, None], flags] = np.rint(matrices[:, flags[:, None], flags])  # Spark's sums of counts are a hair off
    return dict(zip(lines["g"].to_numpy()[::size].tolist(), matrices))


def count_values(prepared: DataFrame, numeric: list[str], categorical: list[str], n_folds: int) -> tuple[dict[int, dict[str, float]], dict[str, list[str]]]:
    """Exact medians of every training set, numbered like the folds of ``sum_products``, and the sorted levels of all rows.

    A median is 0 where all is null. Values are counted once by fold; only these counts are copied to the training sets
    that hold them. Rows of fold 0 only add levels.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        for batch in chain(batches, [None]):
            if batch is not None:
                held.append(batch)
            if not held or batch is not None and sum(b.num_rows for b in held) < COUNTED_ROWS:
                continue
            table, held = pa.Table.from_batches(held), []
            own = table["_folds"].combine_chunks().flatten().to_numpy().reshape(table.num_rows, -1)
            for j, c in enumerate(categorical, len(numeric)):
                found = table[c].unique().drop_null()
                none = pa.nulls(len(found), pa.float64())
                yield pa.record_batch([pa.array(np.full(len(found), j, np.int32)), none, found.cast(pa.string()), pa.array(np.ones(len(found), np.int32)), pa.array(np.zeros(len(found), np.int64))], names=COUNTS)
            for j, c in enumerate(numeric):
                known = pc.is_valid(table[c]).to_numpy()
                values = pc.dictionary_encode(table[c].drop_null().combine_chunks())
                place = values.indices.to_numpy() * n_folds
                for i in range(own.shape[1]):
                    taken = own[known, i] > 0
                    n = np.bincount(place[taken] + own[known, i][taken] - 1)
                    at = np.flatnonzero(n)
                    yield pa.record_batch([pa.array(np.full(len(at), j, np.int32)), values.dictionary.take(pa.array(at // n_folds)), pa.nulls(len(at), pa.string()),
                                           pa.array((i * n_folds + at % n_folds + 1).astype(np.int32)), pa.array(n[at])], names=COUNTS)

    counts = prepared.select("_folds", *numeric, *categorical).mapInArrow(count, "j int, v double, level string, k int, n long").groupBy("j", "v", "level", "k").agg(F.sum("n").alias("n"))
    first = F.floor((F.col("k") - 1) / n_folds).cast("int") * n_folds
    others = F.filter(F.sequence(first + 1, first + n_folds), lambda g: g != F.col("k"))
    sets = F.when(F.col("level").isNull(), others).otherwise(F.array(F.lit(0)))
    found = counts.select("j", "v", "level", "n", F.explode(sets).alias("g")).groupBy("g", "j").agg(
        F.percentile("v", F.lit(0.5), F.col("n")).alias("m"), F.collect_set("level").alias("levels"))
    medians: dict[int, dict[str, float]] = defaultdict(lambda: dict.fromkeys(numeric, 0.0))
    levels: dict[str, list[str]] = {c: [] for c in categorical}
    for r in found.collect():
        if r["j"] < len(numeric):
            medians[r["g"]][numeric[r["j"]]] = float(r["m"])
        else:
            levels[categorical[r["j"] - len(numeric)]] = sorted(r["levels"])
    return medians, levels


@dataclass
class TrainingSums:
    """What all training sets of some fold assignments have in common, and the sums of their folds."""

    numeric: list[str]
    levels: dict[str, list[str]]
    log1p: list[str]
    medians: dict[int, dict[str, float]]
    folds: dict[int, np.ndarray]
    n_folds: int

    @classmethod
    def fit(cls, rows: DataFrame, folds: list[Column], spec: TableSpec, log1p, n_folds: int) -> "TrainingSums":
        """One pass over ``rows`` for medians and levels, and one for the products; they carry ``_y`` = ln(target).

        Under a single assignment, rows of fold 0 are in no training set; ``folds[0]`` has their sums.
        """
        numeric, categorical = spec.numeric(rows), spec.categorical(rows)
        prepared = fill_structural(log1p_columns(rows, list(log1p))).select(
            "_y", F.array(*folds).alias("_folds"), *[F.col(c).cast("double").alias(c) for c in numeric], *categorical)
        medians, levels = count_values(prepared, numeric, categorical, n_folds)
        return cls(numeric, levels, list(log1p), medians, sum_products(prepared, numeric, levels, n_folds), n_folds)

    def training(self, assignment: int = 0) -> dict[int, np.ndarray]:
        """The sums of every training set that has rows, by the fold it leaves out."""
        first = assignment * self.n_folds
        own = {k: self.folds[first + k] for k in range(1, self.n_folds + 1) if first + k in self.folds}
        everything = sum(own.values())
        sets = {k: everything - own.get(k, 0.0) for k in range(1, self.n_folds + 1)} if own else {}
        return {k: train for k, train in sets.items() if train[0, 0] > 0}

    def stats(self, train: np.ndarray, g: int) -> tuple[np.ndarray, GramStats]:
        """The recipe of training set ``g`` as a matrix, and the sums of its design."""
        recipe = fold_recipe(train, self.medians[g], self.numeric, self.levels)
        return recipe, GramStats(train[0, 0], recipe.T @ train @ recipe)

    def recipe(self, train: np.ndarray, g: int) -> LinearRecipe:
        """The same recipe for columns of rows."""
        modes, vocab, at = {}, {}, 1 + 2 * len(self.numeric)
        for c, known in self.levels.items():
            counts = train[0, at : at + len(known)]
            vocab[c] = [known[i] for i in np.flatnonzero(counts > 0)]
            modes[c] = known[int(np.argmax(counts))] if vocab[c] else None
            at += len(known) + 1
        return LinearRecipe(self.numeric, list(self.levels), self.log1p, self.medians[g], _moments(train, self.medians[g], self.numeric), modes, vocab)


def fit_folds(rows: DataFrame, fold: str, penalties: list[Penalty], spec: TableSpec, log1p, n_folds: int) -> dict[Penalty, dict[int, LinearModel]]:
    """Every penalty fitted on the training set of every fold; no row is copied to the sets that hold it."""
    sums = TrainingSums.fit(rows, [F.col(fold).cast("int")], spec, log1p, n_folds)
    models: dict[Penalty, dict[int, LinearModel]] = {pen: {} for pen in penalties}
    for k, train in sums.training().items():
        recipe, (_, stats) = sums.recipe(train, k), sums.stats(train, k)
        for pen in penalties:
            b, w, converged = solve(stats, pen)
            models[pen][k] = LinearModel(recipe, b, w, converged, stats.gram[0, 1 : stats.p + 1] / stats.n)
    return models


def score_penalties(rows: DataFrame, folds: list[Column], penalties: list[Penalty], spec: TableSpec = LINEAR,
                    log1p=LOG1P_COLUMNS, n_folds: int = N_FOLDS, strict: bool = True) -> list[FoldScore]:
    """Out-of-fold errors of every penalty under every fold assignment in ``folds`` (numbered from 1).

    ``rows`` carry ``_y`` = ln(target). If ``strict``, a fit that doesn't converge is an error.
    """
    sums = TrainingSums.fit(rows, folds, spec, [c for c in log1p if c in rows.columns], n_folds)
    out = []
    for i in range(len(folds)):
        for k, train in sums.training(i).items():
            held_out = sums.folds.get(i * n_folds + k)
            if held_out is None:
                continue
            recipe, stats = sums.stats(train, i * n_folds + k)
            for penalty in penalties:
                b, w, converged = solve(stats, penalty)
                if strict and not converged:
                    raise RuntimeError(f"{penalty} did not converge on fold {k}")
                error = recipe @ np.concatenate([[-b], -w, [1.0]])
                out.append(FoldScore(i, k, penalty, int(held_out[0, 0]), float(error @ held_out @ error), int((w != 0).sum()), converged))
    return out


def score_without(sums: TrainingSums, penalty: Penalty, left_out: tuple[str, ...] = ()) -> tuple[list[FoldScore], float | None]:
    """Out-of-fold errors without some raw features, and the RMSE of the fold models' mean on the rows of fold 0.

    The features' design columns are taken out of the sums, so that no variant reads rows. The RMSE is null without
    such rows.
    """
    names = [*sums.numeric, *sums.levels]
    out, errors = [], []
    for k, train in sums.training().items():
        recipe = fold_recipe(train, sums.medians[k], sums.numeric, sums.levels)
        kept = [names[s] not in left_out for s in design_sources(train, sums.numeric, sums.levels)]
        recipe = recipe[:, [True, *kept, True]]
        b, w, converged = solve(GramStats(train[0, 0], recipe.T @ train @ recipe), penalty)
        errors.append(recipe @ np.concatenate([[-b], -w, [1.0]]))
        held_out = sums.folds.get(k)
        if held_out is not None:
            out.append(FoldScore(0, k, penalty, int(held_out[0, 0]), float(errors[-1] @ held_out @ errors[-1]), int((w != 0).sum()), converged))
    unseen = sums.folds.get(0)
    if unseen is None or not errors:
        return out, None
    error = np.mean(errors, axis=0)
    return out, float(max(error @ unseen @ error, 0.0) / unseen[0, 0]) ** 0.5

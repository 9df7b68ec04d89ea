"""Order statistics, quantiles and range widths against sorted lists."""

import math
import random

import numpy as np
import pytest

from tabreg.operators.price_range import fit_widths
from tabreg.operators.selection import order_statistics, quantiles


@pytest.fixture(scope="module")
def groups():
    rng = random.Random(3)
    return {
        "distinct": [rng.gauss(0, 1) for _ in range(3000)],
        "far apart": [rng.choice([-1, 1]) * 10 ** rng.uniform(-300, 300) for _ in range(500)] + [1.7e308, -1.7e308],
        "ties": [float(rng.randrange(5)) for _ in range(200)],
        "single": [7.0],
        None: [1.0, 2.0],
    }


@pytest.fixture(scope="module")
def rows(spark, groups):
    table = [(g, v) for g, values in groups.items() for v in values] + [("ties", None), ("ties", math.nan), ("only null", None)]
    return spark.createDataFrame(table, "g string, v double").repartition(5)


def test_every_rank_is_exact(rows, groups):
    wanted = lambda n: {0, 1, n // 3, n // 2 + 1, n, n + 1}
    found = order_statistics(rows, ["g"], "v", wanted)
    assert found == {(g,): (len(v), {k: sorted(v)[k - 1] for k in wanted(len(v)) if 1 <= k <= len(v)}) for g, v in groups.items()}


def test_quantiles_interpolate(rows, groups):
    for (g,), (n, found) in quantiles(rows, ["g"], "v", [0.1, 0.5, 1.0]).items():
        if g != "far apart":
            assert n == len(groups[g]) and found == pytest.approx(np.quantile(groups[g], [0.1, 0.5, 1.0]).tolist(), rel=1e-12)
    assert quantiles(rows.limit(0), [], "v", [0.5]) == {}


def test_widths_hold_nine_in_ten(spark):
    table = [("large", float(i)) for i in range(1, 100)] + [("small", 1000.0 + i) for i in range(8)] + [(None, 0.5)]
    errors = spark.createDataFrame(table, "place string, error double")
    found = fit_widths(errors, "place", "error")
    everything = sorted(e for _, e in table)
    assert found.groups == {"large": 90.0} and found.everywhere == everything[108 + 1 - 109 // 10 - 1]
    seen = spark.createDataFrame([("large",), ("small",), ("new",), (None,)], "place string").select(found.width("place")).collect()
    assert [r[0] for r in seen] == [90.0] + 3 * [found.everywhere]
    assert fit_widths(errors.limit(0), "place", "error").everywhere is None

"""Prediction ranges from out-of-fold errors, one width for each group of rows."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabreg.operators.selection import order_statistics

#: One in this many true values may lie outside its range.
MISSES = 10


def _rank(n: int) -> int:
    return n + 1 - (n + 1) // MISSES


@dataclass(frozen=True)
class RangeWidths:
    """Half the width of the range in log price: by group, and for groups without one of their own."""

    groups: dict[str, float]
    everywhere: float | None

    def width(self, group: str) -> Column:
        if not self.groups:
            return F.lit(self.everywhere).cast("double")
        known = F.create_map(*[F.lit(x) for item in sorted(self.groups.items()) for x in item])
        return F.coalesce(F.try_element_at(known, F.col(group)), F.lit(self.everywhere).cast("double"))


def fit_widths(errors: DataFrame, group: str, error: str) -> RangeWidths:
    """Widths that hold nine in ten of the absolute out-of-fold errors of every group.

    Groups of under nine rows, null and unseen groups take the width of all rows; under nine rows in all give null.
    """
    own = order_statistics(errors.where(F.col(group).isNotNull()), [group], error, lambda n: [_rank(n)])
    everywhere = order_statistics(errors, [], error, lambda n: [_rank(n)])
    n, at = everywhere.get((), (0, {}))
    return RangeWidths({g: at[_rank(n)] for (g,), (n, at) in own.items() if at}, at.get(_rank(n)))

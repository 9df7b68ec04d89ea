"""Column expressions shared by the operators: hashing, validity and statistics."""

from tabreg.functions.exprs import (
    adjusted_skew,
    broadcast_if_small,
    finite,
    hash_rank_key,
    pearson,
    unpivot_columns,
    valid_positive,
)

__all__ = [
    "adjusted_skew",
    "broadcast_if_small",
    "finite",
    "hash_rank_key",
    "pearson",
    "unpivot_columns",
    "valid_positive",
]

"""Column roles and fixed parameters of the house-sale regression workflow.

Nothing in the operators is hard-coded to one table: they take a
``TableSpec`` (key, target and the feature columns read from the schema)
and the rule lists below as arguments.  The defaults describe the ``homes``
and ``listings`` tables.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql.types import NumericType

# Seed of every hash-ranked split (holdout, folds, permutation repeats).
DEFAULT_SEED = 12648430

# Share of distinct keys held out, and the number of CV folds.
HOLDOUT_SHARE_DENOMINATOR = 5  # ceil(n / 5) keys, i.e. ceil(0.2 * n)
N_FOLDS = 5

# Columns dropped by every recipe but the network's (18 names).
LINEAR_EXCLUDED = (
    "Utilities", "Condition2", "BsmtUnfSF", "BldgType", "HouseStyle", "Exterior2nd", "GarageQual",
    "Street", "Alley", "RoofMatl", "Heating", "LowQualFinSF", "PoolQC", "BedroomAbvGr", "TotRmsAbvGrd",
    "GarageYrBlt", "MasVnrArea", "Fireplaces",
)

# Right-skewed area columns that the linear and network recipes log1p first.
LOG1P_COLUMNS = ("LotArea", "LotFrontage", "FirstFlrSF", "GrLivArea")

# Area columns compared before and after log1p in the profile.
SKEW_COMPARISON_COLUMNS = ("GrLivArea", "LotArea", "TotalBsmtSF", "FirstFlrSF", "GarageArea", "MasVnrArea")

# Ordered quality grades encoded by the code book order.
ORDINAL_COLUMNS = (
    "ExterQual", "ExterCond", "BsmtQual", "BsmtCond", "HeatingQC", "KitchenQual", "FireplaceQu",
    "GarageQual", "GarageCond", "PoolQC",
)

# Features of the nearest-neighbour pricer; the two listed second are log1p'd.
KNN_FEATURES = ("OverallQual", "GrLivArea", "TotalBsmtSF", "GarageCars", "YearBuilt", "FullBath", "LotArea")
KNN_LOG1P = ("GrLivArea", "LotArea")

# Default blend of the three model families, in log space.
BLEND_WEIGHTS = {"lasso": 0.400, "catboost": 0.275, "dnn": 0.325}

# Penalties of the linear learners (sum-of-squares scale noted per model).
RIDGE_ALPHA = 15.0          # SSE + alpha * |w|^2
LASSO_ALPHA = 0.000225      # SSE / 2n + alpha * |w|_1
ELASTIC_NET_ALPHA = 0.0004  # SSE / 2n + alpha * l1 * |w|_1 + alpha * (1 - l1) / 2 * |w|^2
ELASTIC_NET_L1_RATIO = 0.9


@dataclass(frozen=True)
class StructuralRule:
    """A null in ``columns`` means "object absent" only where ``guard`` holds.

    ``guard`` is a list of ``(column, value)`` equalities joined by AND;
    an empty guard always holds.  ``label`` replaces the null when filling.
    """

    guard: tuple[tuple[str, float], ...]
    columns: tuple[str, ...]
    label: str | None


# Structural-null rules used to fill categories (labels) and, with the
# garage-year rule added, to tell structural from true nulls when profiling.
STRUCTURAL_RULES = (
    StructuralRule((("PoolArea", 0.0),), ("PoolQC",), "NoPool"),
    StructuralRule((("Fireplaces", 0.0),), ("FireplaceQu",), "NoFireplace"),
    StructuralRule((("GarageCars", 0.0), ("GarageArea", 0.0)),
                   ("GarageType", "GarageFinish", "GarageQual", "GarageCond"), "NoGarage"),
    StructuralRule((("TotalBsmtSF", 0.0),),
                   ("BsmtQual", "BsmtCond", "BsmtExposure", "BsmtFinType1", "BsmtFinType2"), "NoBasement"),
    StructuralRule((), ("Alley",), "NoAlley"),
    StructuralRule((), ("Fence",), "NoFence"),
    StructuralRule((), ("MiscFeature",), "NoMiscFeature"),
)
PROFILE_ONLY_RULES = (
    StructuralRule((("GarageCars", 0.0), ("GarageArea", 0.0)), ("GarageYrBlt",), None),
)


@dataclass(frozen=True)
class TableSpec:
    """Roles of the columns of a keyed table with a positive target."""

    key: str = "Id"
    target: str = "SalePrice"
    exclude: tuple[str, ...] = field(default_factory=tuple)

    def _kept(self, df: DataFrame):
        # Columns starting with "_" are working columns of the operators, never features.
        drop = {self.key, self.target, *self.exclude}
        return [f for f in df.schema.fields if f.name not in drop and not f.name.startswith("_")]

    def features(self, df: DataFrame) -> list[str]:
        return [f.name for f in self._kept(df)]

    def numeric(self, df: DataFrame) -> list[str]:
        return [f.name for f in self._kept(df) if isinstance(f.dataType, NumericType)]

    def categorical(self, df: DataFrame) -> list[str]:
        return [f.name for f in self._kept(df) if not isinstance(f.dataType, NumericType)]

    def without(self, columns) -> "TableSpec":
        return TableSpec(self.key, self.target, tuple(dict.fromkeys((*self.exclude, *columns))))


HOMES = TableSpec()
LINEAR = HOMES.without(LINEAR_EXCLUDED)

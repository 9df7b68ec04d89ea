"""DuckDB SQL stating the transformer jobs, used to test them."""

# Long form of the categorical columns of a table, as (Id, feature, value).
_CATEGORICAL = ("MSSubClass, MSZoning, Street, Alley, LotShape, LandContour, Utilities, LotConfig, LandSlope, "
                "Neighborhood, Condition1, Condition2, BldgType, HouseStyle, RoofStyle, RoofMatl, Exterior1st, "
                "Exterior2nd, MasVnrType, ExterQual, ExterCond, Foundation, BsmtQual, BsmtCond, BsmtExposure, "
                "BsmtFinType1, BsmtFinType2, Heating, HeatingQC, CentralAir, Electrical, KitchenQual, Functional, "
                "FireplaceQu, GarageType, GarageFinish, GarageQual, GarageCond, PavedDrive, PoolQC, Fence, "
                "MiscFeature, SaleType, SaleCondition")

LEVELS_CTE = f"""
fit_long AS (UNPIVOT (SELECT {_CATEGORICAL} FROM homes) ON COLUMNS(*) INTO NAME feature VALUE value),
lst_wide AS (SELECT Id, {_CATEGORICAL} FROM listings),
lst_long AS (SELECT * FROM lst_wide UNPIVOT INCLUDE NULLS (value FOR feature IN ({_CATEGORICAL}))),
levels AS (
  SELECT feature, value, row_number() OVER (PARTITION BY feature ORDER BY value) AS position,
         count(*) OVER (PARTITION BY feature) AS k
  FROM (SELECT DISTINCT feature, value FROM fit_long WHERE value IS NOT NULL)
),
widths AS (SELECT feature, count(*) AS k FROM levels GROUP BY feature)"""

ONE_HOT_FULL_SQL = "WITH" + LEVELS_CTE + """
SELECT l.Id, l.feature, v.position::INT AS level_index, coalesce(w.k, 0)::INT AS width
FROM lst_long l LEFT JOIN levels v ON v.feature = l.feature AND v.value = l.value
LEFT JOIN widths w ON w.feature = l.feature
"""

ONE_HOT_DROP_FIRST_SQL = "WITH" + LEVELS_CTE + """
SELECT l.Id, l.feature, CASE WHEN v.position > 1 THEN v.position - 1 END::INT AS level_index,
       greatest(coalesce(w.k, 0) - 1, 0)::INT AS width
FROM lst_long l LEFT JOIN levels v ON v.feature = l.feature AND v.value = l.value
LEFT JOIN widths w ON w.feature = l.feature
"""

CATEGORY_INDEX_SQL = f"""
WITH fit_long AS (UNPIVOT (SELECT {_CATEGORICAL} FROM homes) ON COLUMNS(*) INTO NAME feature VALUE value),
lst_wide AS (SELECT Id, {_CATEGORICAL} FROM listings),
lst_long AS (SELECT * FROM lst_wide UNPIVOT INCLUDE NULLS (value FOR feature IN ({_CATEGORICAL}))),
levels AS (
  SELECT feature, value, row_number() OVER (PARTITION BY feature ORDER BY value) AS position
  FROM (SELECT DISTINCT feature, value FROM fit_long WHERE value IS NOT NULL AND value <> 'Unknown')
),
widths AS (SELECT feature, count(*) AS m FROM levels GROUP BY feature)
SELECT l.Id, l.feature, coalesce(v.position, 0)::INT AS index, (coalesce(w.m, 0) + 1)::INT AS cardinality
FROM lst_long l LEFT JOIN levels v ON v.feature = l.feature AND v.value = l.value
LEFT JOIN widths w ON w.feature = l.feature
"""

IMPUTE_MODE_SQL = f"""
WITH fit_long AS (UNPIVOT (SELECT {_CATEGORICAL} FROM homes) ON COLUMNS(*) INTO NAME feature VALUE value),
modes AS (
  SELECT feature, value FROM (
    SELECT feature, value, row_number() OVER (PARTITION BY feature ORDER BY count(*) DESC, value) AS r
    FROM fit_long WHERE value IS NOT NULL GROUP BY feature, value) WHERE r = 1
),
lst_wide AS (SELECT Id, {_CATEGORICAL} FROM listings),
lst_long AS (SELECT * FROM lst_wide UNPIVOT INCLUDE NULLS (value FOR feature IN ({_CATEGORICAL}))),
filled AS (SELECT l.Id, l.feature, coalesce(l.value, m.value) AS value FROM lst_long l LEFT JOIN modes m USING (feature))
PIVOT filled ON feature IN ({_CATEGORICAL}) USING first(value) GROUP BY Id
"""

QUANTILE_TRANSFORM_SQL = """
WITH fit AS (UNPIVOT (SELECT GrLivArea, LotArea, TotalBsmtSF FROM homes) ON COLUMNS(*) INTO NAME feature VALUE v),
lst_wide AS (SELECT Id, GrLivArea, LotArea, TotalBsmtSF FROM listings),
lst AS (SELECT * FROM lst_wide UNPIVOT INCLUDE NULLS (x FOR feature IN (GrLivArea, LotArea, TotalBsmtSF)))
SELECT l.Id, l.feature,
       CASE WHEN l.x IS NOT NULL THEN
         (SELECT (count(*) FILTER (WHERE f.v < l.x) + 0.5 * count(*) FILTER (WHERE f.v = l.x)) / count(*)
          FROM fit f WHERE f.feature = l.feature) END AS q
FROM lst l
"""

ORDINAL_ENCODE_SQL = """
WITH book AS (SELECT DISTINCT column_name, code, position FROM code_book),
k AS (SELECT column_name, count(DISTINCT code) AS k FROM book GROUP BY column_name),
lst_wide AS (SELECT Id, ExterQual, ExterCond, BsmtQual, BsmtCond, HeatingQC, KitchenQual, FireplaceQu, GarageQual,
                    GarageCond, PoolQC FROM listings),
lst AS (SELECT * FROM lst_wide UNPIVOT INCLUDE NULLS (value FOR feature IN (ExterQual, ExterCond, BsmtQual, BsmtCond,
        HeatingQC, KitchenQual, FireplaceQu, GarageQual, GarageCond, PoolQC)))
SELECT l.Id, l.feature, coalesce(k.k + 1 - b.position, 0)::INT AS score
FROM lst l LEFT JOIN book b ON b.column_name = l.feature AND b.code = l.value
LEFT JOIN k ON k.column_name = l.feature
"""

IMPUTE_VARIANTS_SQL = """
WITH hood AS (SELECT Neighborhood, median(LotFrontage) AS m FROM homes GROUP BY Neighborhood),
overall AS (SELECT median(LotFrontage) AS m FROM homes)
SELECT Id, (LotFrontage IS NULL)::INT AS lot_frontage_missing, (MasVnrArea IS NULL)::INT AS masonry_missing,
       coalesce(LotFrontage, hood.m, overall.m) AS lot_frontage_filled
FROM listings LEFT JOIN hood USING (Neighborhood), overall
"""

STANDARDIZE_TARGET_SQL = """
WITH v AS (SELECT Id, SalePrice, ln(SalePrice) AS y FROM homes WHERE SalePrice > 0 AND isfinite(SalePrice)),
m AS (SELECT avg(y) AS mu, stddev_pop(y) AS sd FROM v)
SELECT DISTINCT Id, SalePrice, (y - mu) / sd AS target_z FROM v, m
"""

_NUMERIC_LIST = ("LotFrontage", "LotArea", "OverallQual", "OverallCond", "YearBuilt", "YearRemodAdd", "MasVnrArea",
                 "BsmtFinSF1", "BsmtFinSF2", "BsmtUnfSF", "TotalBsmtSF", "FirstFlrSF", "SecondFlrSF", "LowQualFinSF",
                 "GrLivArea", "BsmtFullBath", "BsmtHalfBath", "FullBath", "HalfBath", "BedroomAbvGr", "KitchenAbvGr",
                 "TotRmsAbvGrd", "Fireplaces", "GarageYrBlt", "GarageCars", "GarageArea", "WoodDeckSF", "OpenPorchSF",
                 "EnclosedPorch", "ThreeSsnPorch", "ScreenPorch", "PoolArea", "MiscVal", "MoSold", "YrSold")

LOG1P_FEATURES_SQL = """
SELECT Id, ln(1 + LotArea) AS LotArea, ln(1 + LotFrontage) AS LotFrontage, ln(1 + FirstFlrSF) AS FirstFlrSF,
       ln(1 + GrLivArea) AS GrLivArea
FROM listings
"""

FILL_STRUCTURAL_SQL = """
SELECT Id,
  CASE WHEN PoolQC IS NULL AND coalesce(PoolArea = 0, false) THEN 'NoPool' ELSE PoolQC END AS PoolQC,
  CASE WHEN FireplaceQu IS NULL AND coalesce(Fireplaces = 0, false) THEN 'NoFireplace' ELSE FireplaceQu END
    AS FireplaceQu,
  CASE WHEN GarageType IS NULL AND coalesce(GarageCars = 0 AND GarageArea = 0, false) THEN 'NoGarage'
       ELSE GarageType END AS GarageType,
  CASE WHEN GarageFinish IS NULL AND coalesce(GarageCars = 0 AND GarageArea = 0, false) THEN 'NoGarage'
       ELSE GarageFinish END AS GarageFinish,
  CASE WHEN GarageQual IS NULL AND coalesce(GarageCars = 0 AND GarageArea = 0, false) THEN 'NoGarage'
       ELSE GarageQual END AS GarageQual,
  CASE WHEN GarageCond IS NULL AND coalesce(GarageCars = 0 AND GarageArea = 0, false) THEN 'NoGarage'
       ELSE GarageCond END AS GarageCond,
  CASE WHEN BsmtQual IS NULL AND coalesce(TotalBsmtSF = 0, false) THEN 'NoBasement' ELSE BsmtQual END AS BsmtQual,
  CASE WHEN BsmtCond IS NULL AND coalesce(TotalBsmtSF = 0, false) THEN 'NoBasement' ELSE BsmtCond END AS BsmtCond,
  CASE WHEN BsmtExposure IS NULL AND coalesce(TotalBsmtSF = 0, false) THEN 'NoBasement' ELSE BsmtExposure END
    AS BsmtExposure,
  CASE WHEN BsmtFinType1 IS NULL AND coalesce(TotalBsmtSF = 0, false) THEN 'NoBasement' ELSE BsmtFinType1 END
    AS BsmtFinType1,
  CASE WHEN BsmtFinType2 IS NULL AND coalesce(TotalBsmtSF = 0, false) THEN 'NoBasement' ELSE BsmtFinType2 END
    AS BsmtFinType2,
  coalesce(Alley, 'NoAlley') AS Alley, coalesce(Fence, 'NoFence') AS Fence,
  coalesce(MiscFeature, 'NoMiscFeature') AS MiscFeature
FROM listings
"""

# Median of each numeric column over all sales (0 when a column has no values).
MEDIANS_CTE = ("med AS (SELECT " + ", ".join(f"coalesce(median({c}), 0) AS {c}" for c in _NUMERIC_LIST)
               + " FROM homes)")

IMPUTE_MEDIAN_SQL = "WITH " + MEDIANS_CTE + "\nSELECT l.Id, " + ", ".join(
    f"coalesce(l.{c}, med.{c}) AS {c}" for c in _NUMERIC_LIST) + " FROM listings l, med"

STANDARD_SCALE_SQL = ("WITH " + MEDIANS_CTE + ",\nmom AS (SELECT "
                      + ", ".join(f"avg(coalesce(h.{c}, med.{c})) AS m_{c}, stddev_pop(coalesce(h.{c}, med.{c})) AS s_{c}"
                                  for c in _NUMERIC_LIST)
                      + " FROM homes h, med)\nSELECT l.Id, "
                      + ", ".join(f"(coalesce(l.{c}, med.{c}) - m_{c}) / CASE WHEN s_{c} > 0 THEN s_{c} ELSE 1 END AS {c}"
                                  for c in _NUMERIC_LIST)
                      + " FROM listings l, med, mom")

DERIVED_FEATURES_SQL = """
SELECT Id, YrSold - YearBuilt AS house_age, YrSold - YearRemodAdd AS remodel_age,
       TotalBsmtSF + FirstFlrSF + SecondFlrSF AS total_sf,
       FullBath + 0.5 * HalfBath + BsmtFullBath + 0.5 * BsmtHalfBath AS total_baths,
       WoodDeckSF + OpenPorchSF + EnclosedPorch + ThreeSsnPorch + ScreenPorch AS porch_sf,
       PoolArea > 0 AS has_pool, GarageArea > 0 AS has_garage, TotalBsmtSF > 0 AS has_basement,
       Fireplaces > 0 AS has_fireplace, SecondFlrSF > 0 AS has_second_floor
FROM listings
"""

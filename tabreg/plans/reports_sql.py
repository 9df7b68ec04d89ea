"""DuckDB SQL stating the profiling reports, used to test them.

``dev`` holds the development rows (every row whose sale is not held out);
-0.0 is counted as 0.0 (``x + 0.0``), as numbers compare; DuckDB's ``skewness`` is already the adjusted sample form and
``quantile_cont`` interpolates linearly at (n - 1) q.
"""

from tabreg.plans.splits_sql import HOLDOUT_CTE
from tabreg.plans.transforms_sql import _CATEGORICAL

_NUMERIC = ("LotFrontage, LotArea, OverallQual, OverallCond, YearBuilt, YearRemodAdd, MasVnrArea, BsmtFinSF1, "
            "BsmtFinSF2, BsmtUnfSF, TotalBsmtSF, FirstFlrSF, SecondFlrSF, LowQualFinSF, GrLivArea, BsmtFullBath, "
            "BsmtHalfBath, FullBath, HalfBath, BedroomAbvGr, KitchenAbvGr, TotRmsAbvGrd, Fireplaces, GarageYrBlt, "
            "GarageCars, GarageArea, WoodDeckSF, OpenPorchSF, EnclosedPorch, ThreeSsnPorch, ScreenPorch, PoolArea, "
            "MiscVal, MoSold, YrSold")

# Valid dev targets with their log.
VALID_CTE = HOLDOUT_CTE + """,
valid AS (SELECT *, ln(SalePrice) AS y FROM dev WHERE SalePrice > 0 AND isfinite(SalePrice))"""

TABLE_OVERVIEW_SQL = "WITH" + HOLDOUT_CTE + """,
counts AS (UNPIVOT (SELECT count(COLUMNS(*)) FROM dev) ON COLUMNS(*) INTO NAME column_name VALUE non_null),
types AS (SELECT column_name, lower(data_type) AS t FROM information_schema.columns WHERE table_name = 'homes')
SELECT c.column_name,
       CASE WHEN c.column_name = 'Id' THEN 'key' WHEN c.column_name = 'SalePrice' THEN 'target'
            WHEN t.t IN ('double', 'bigint', 'integer') THEN 'numeric' ELSE 'categorical' END AS kind,
       CASE WHEN t.t = 'varchar' THEN 'string' ELSE t.t END AS data_type,
       c.non_null::BIGINT AS non_null, (SELECT count(*) FROM dev)::BIGINT AS rows
FROM counts c JOIN types t USING (column_name)
"""

DUPLICATE_COUNTS_SQL = "WITH" + HOLDOUT_CTE + """
SELECT (count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM dev)))::BIGINT AS full_rows,
       (count(*) - (SELECT count(*) FROM (SELECT DISTINCT * EXCLUDE (Id) FROM dev)))::BIGINT AS without_key,
       (count(*) - (SELECT count(*) FROM (SELECT DISTINCT * EXCLUDE (Id, SalePrice) FROM dev)))::BIGINT
         AS features_only
FROM dev
"""

MISSING_SUMMARY_SQL = "WITH" + HOLDOUT_CTE + """,
counts AS (UNPIVOT (SELECT count(*) - count(COLUMNS(* EXCLUDE (Id, SalePrice))) FROM dev) ON COLUMNS(*)
           INTO NAME feature VALUE missing_count),
types AS (SELECT column_name AS feature, lower(data_type) AS t FROM information_schema.columns
          WHERE table_name = 'homes')
SELECT feature, missing_count::BIGINT AS missing_count, 100.0 * missing_count / (SELECT count(*) FROM dev)
       AS missing_share, CASE WHEN t = 'varchar' THEN 'string' ELSE t END AS data_type
FROM counts JOIN types USING (feature) WHERE missing_count > 0
"""

DESCRIBE_TARGET_SQL = "WITH" + VALID_CTE + """
SELECT count(*)::BIGINT AS count, avg(SalePrice) AS mean, stddev_samp(SalePrice) AS std, min(SalePrice) AS min,
       quantile_cont(SalePrice, 0.25) AS q25, quantile_cont(SalePrice, 0.5) AS median,
       quantile_cont(SalePrice, 0.75) AS q75, max(SalePrice) AS max, skewness(SalePrice) AS skew,
       skewness(y) AS log_skew
FROM valid
"""

IQR_SUMMARY_SQL = "WITH" + VALID_CTE + """,
scales AS (SELECT 'raw' AS scale, SalePrice AS v FROM valid UNION ALL SELECT 'log', y FROM valid),
q AS (SELECT scale, quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.75) AS q3 FROM scales GROUP BY scale)
SELECT q.scale, q1, q3, q3 - q1 AS iqr, q1 - 1.5 * (q3 - q1) AS lower, q3 + 1.5 * (q3 - q1) AS upper,
       count(*) FILTER (WHERE v < q1 - 1.5 * (q3 - q1))::BIGINT AS below,
       count(*) FILTER (WHERE v > q3 + 1.5 * (q3 - q1))::BIGINT AS above
FROM q JOIN scales USING (scale) GROUP BY ALL
"""

IQR_OUTLIERS_SQL = "WITH" + VALID_CTE + """,
f AS (SELECT quantile_cont(y, 0.25) AS q1, quantile_cont(y, 0.75) AS q3 FROM valid),
d AS (SELECT DISTINCT * FROM dev WHERE SalePrice > 0 AND isfinite(SalePrice))
SELECT Id, SalePrice, CASE WHEN ln(SalePrice) < q1 - 1.5 * (q3 - q1) THEN 'low' ELSE 'high' END AS side
FROM d, f WHERE ln(SalePrice) < q1 - 1.5 * (q3 - q1) OR ln(SalePrice) > q3 + 1.5 * (q3 - q1)
"""

CROSSTAB_MARGINS_SQL = "WITH" + HOLDOUT_CTE + """
SELECT coalesce(SaleType, 'All') AS sale_type, coalesce(SaleCondition, 'All') AS sale_condition,
       count(*)::BIGINT AS rows
FROM dev WHERE SaleType IS NOT NULL AND SaleCondition IS NOT NULL
GROUP BY CUBE (SaleType, SaleCondition)
"""

GROUP_SUMMARY_SQL = "WITH" + VALID_CTE + """
SELECT SaleType AS sale_type, SaleCondition AS sale_condition, count(*)::BIGINT AS samples,
       quantile_cont(SalePrice, 0.5) AS median_price, avg(SalePrice) AS mean_price
FROM valid WHERE SaleType IS NOT NULL AND SaleCondition IS NOT NULL GROUP BY ALL
"""

TARGET_CORRELATIONS_SQL = "WITH" + VALID_CTE + f""",
long AS (SELECT * FROM (SELECT y, {_NUMERIC} FROM valid) UNPIVOT (x FOR feature IN ({_NUMERIC}))),
r AS (SELECT feature, CASE WHEN var_pop(x) > 0 AND var_pop(y) > 0 THEN corr(x, y) END AS r FROM long
      GROUP BY feature)
SELECT feature, r, row_number() OVER (ORDER BY r IS NULL, abs(r) DESC, feature)::INT AS rank FROM r
"""

ETA_SQUARED_SQL = "WITH" + VALID_CTE + f""",
long AS (SELECT y, feature, coalesce(level, 'Missing') AS level FROM (SELECT y, {_CATEGORICAL} FROM valid)
         UNPIVOT INCLUDE NULLS (level FOR feature IN ({_CATEGORICAL}))),
tot AS (SELECT avg(y) AS mu, var_pop(y) * count(*) AS sst FROM valid),
g AS (SELECT feature, level, count(*) AS ng, avg(y) AS mg FROM long GROUP BY ALL),
e AS (SELECT feature, CASE WHEN sst > 0 THEN sum(ng * (mg - mu) ^ 2) / sst ELSE 0 END AS eta_squared,
             count(*)::BIGINT AS levels FROM g, tot GROUP BY feature, sst)
SELECT feature, eta_squared, levels, row_number() OVER (ORDER BY eta_squared DESC, feature)::INT AS rank FROM e
"""

SKEW_COMPARISON_SQL = "WITH" + HOLDOUT_CTE + """,
long AS (SELECT * FROM (SELECT GrLivArea, LotArea, TotalBsmtSF, FirstFlrSF, GarageArea, MasVnrArea FROM dev)
         UNPIVOT INCLUDE NULLS (x FOR feature IN (GrLivArea, LotArea, TotalBsmtSF, FirstFlrSF, GarageArea,
                                                  MasVnrArea)))
SELECT feature, CASE WHEN count(x) >= 3 AND var_pop(x) > 0 THEN skewness(x) END AS raw_skew,
       CASE WHEN count(x) FILTER (WHERE x >= -1) >= 3 AND var_pop(ln(1 + x)) FILTER (WHERE x >= -1) > 0
            THEN skewness(ln(1 + x)) FILTER (WHERE x >= -1) END AS log1p_skew,
       count(*) FILTER (WHERE x IS NULL)::BIGINT AS missing_count,
       100.0 * count(*) FILTER (WHERE x = 0) / count(*) AS zero_share
FROM long GROUP BY feature
"""

NUMERIC_PROFILE_SQL = "WITH" + HOLDOUT_CTE + f""",
long AS (SELECT * FROM (SELECT {_NUMERIC} FROM dev) UNPIVOT INCLUDE NULLS (x FOR feature IN ({_NUMERIC}))),
p AS (SELECT feature, count(DISTINCT x)::BIGINT AS distinct_values, min(x) AS minimum,
             count(*) FILTER (WHERE x IS NULL)::BIGINT AS missing_count,
             100.0 * count(*) FILTER (WHERE x = 0) / count(*) AS zero_share,
             CASE WHEN count(x) >= 3 AND var_pop(x) > 0 THEN skewness(x) END AS skew
      FROM long GROUP BY feature)
SELECT feature, distinct_values, minimum, missing_count, zero_share, skew, abs(skew) AS abs_skew FROM p
"""

HISTOGRAM_SQL = "WITH" + VALID_CTE + """,
scales AS (SELECT 'raw' AS scale, SalePrice AS v FROM valid UNION ALL SELECT 'log', y FROM valid),
rng AS (SELECT scale, min(v) AS lo, max(v) AS hi FROM scales GROUP BY scale),
binned AS (
  SELECT s.scale, CASE WHEN hi = lo THEN 1 ELSE
           (SELECT max(b) FROM range(1, 31) t(b) WHERE s.v >= lo + (b - 1) * (hi - lo) / 30) END AS bin
  FROM scales s JOIN rng USING (scale)
),
grid AS (SELECT scale, b AS bin, lo + (b - 1) * (hi - lo) / 30 AS lower, lo + b * (hi - lo) / 30 AS upper
         FROM rng, range(1, 31) t(b))
SELECT g.scale, g.bin::INT AS bin, g.lower, g.upper, count(x.bin)::BIGINT AS rows
FROM grid g LEFT JOIN binned x ON x.scale = g.scale AND x.bin = g.bin GROUP BY ALL
"""

BOX_STATS_SQL = "WITH" + VALID_CTE + """,
q AS (SELECT Neighborhood AS neighborhood, count(*)::BIGINT AS n, quantile_cont(y, 0.25) AS q1,
             quantile_cont(y, 0.5) AS median, quantile_cont(y, 0.75) AS q3
      FROM valid WHERE Neighborhood IS NOT NULL GROUP BY 1)
SELECT q.neighborhood, n, q1, median, q3,
       min(y) FILTER (WHERE y >= q1 - 1.5 * (q3 - q1)) AS whisker_low,
       max(y) FILTER (WHERE y <= q3 + 1.5 * (q3 - q1)) AS whisker_high,
       count(*) FILTER (WHERE y < q1 - 1.5 * (q3 - q1) OR y > q3 + 1.5 * (q3 - q1))::BIGINT AS outliers,
       row_number() OVER (ORDER BY median, q.neighborhood)::INT AS "order"
FROM q JOIN valid v ON v.Neighborhood = q.neighborhood GROUP BY q.neighborhood, n, q1, median, q3
"""

PRICE_PER_SQFT_SQL = "WITH" + VALID_CTE + """
SELECT Neighborhood AS neighborhood, YrSold::INT AS year, count(*)::BIGINT AS sales,
       quantile_cont(SalePrice / GrLivArea, 0.5) AS median_ppsf, quantile_cont(SalePrice / GrLivArea, 0.25) AS q1_ppsf,
       quantile_cont(SalePrice / GrLivArea, 0.75) AS q3_ppsf
FROM valid WHERE GrLivArea > 0 GROUP BY ALL
"""

NEAR_CONSTANT_SQL = "WITH" + HOLDOUT_CTE + f""",
num AS (SELECT * FROM (SELECT {_NUMERIC} FROM dev) UNPIVOT INCLUDE NULLS (x FOR feature IN ({_NUMERIC}))),
cat AS (SELECT * FROM (SELECT {_CATEGORICAL} FROM dev) UNPIVOT INCLUDE NULLS (v FOR feature IN ({_CATEGORICAL}))),
cells AS (SELECT feature, (x + 0.0)::VARCHAR AS value, x + 0.0 AS num, count(*) AS c FROM num GROUP BY ALL
          UNION ALL SELECT feature, v, NULL, count(*) FROM cat GROUP BY ALL),
ranked AS (SELECT *, count(*) OVER (PARTITION BY feature) AS d,
                  row_number() OVER (PARTITION BY feature ORDER BY c DESC, value IS NULL, num, value) AS r
           FROM cells)
SELECT feature, d::BIGINT AS distinct_values, value AS top_value, 100.0 * c / (SELECT count(*) FROM dev) AS top_share,
       d = 1 AS is_constant, d > 1 AND 100.0 * c / (SELECT count(*) FROM dev) >= 95 AS is_near_constant
FROM ranked WHERE r = 1
"""

TRUE_MISSING_SUMMARY_SQL = "WITH" + HOLDOUT_CTE + f""",
g AS (SELECT *, coalesce(PoolArea = 0, false) AS pool, coalesce(Fireplaces = 0, false) AS fire,
             coalesce(GarageCars = 0 AND GarageArea = 0, false) AS garage, coalesce(TotalBsmtSF = 0, false) AS bsmt
      FROM dev),
flags AS (
  SELECT {", ".join(f"({c} IS NULL)" + (" AND NOT pool" if c == "PoolQC" else " AND NOT fire" if c == "FireplaceQu"
                     else " AND NOT garage" if c in ("GarageType", "GarageYrBlt", "GarageFinish", "GarageQual",
                                                     "GarageCond")
                     else " AND NOT bsmt" if c in ("BsmtQual", "BsmtCond", "BsmtExposure", "BsmtFinType1",
                                                   "BsmtFinType2")
                     else " AND false" if c in ("MiscFeature", "Alley", "Fence") else "") + f" AS {c}"
                     for c in (_NUMERIC + ", " + _CATEGORICAL).split(", "))}
  FROM g
),
counts AS (UNPIVOT (SELECT sum(COLUMNS(*)::INT) FROM flags) ON COLUMNS(*) INTO NAME feature VALUE missing_count)
SELECT feature, missing_count::BIGINT AS missing_count, 100.0 * missing_count / (SELECT count(*) FROM dev)
       AS missing_share
FROM counts WHERE missing_count > 0
"""

VALUE_COUNTS_SQL = "WITH" + HOLDOUT_CTE + f""",
filled AS (
  SELECT * REPLACE (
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
    coalesce(MiscFeature, 'NoMiscFeature') AS MiscFeature)
  FROM dev
),
raw AS (SELECT feature, value, count(*) AS c FROM (SELECT {_CATEGORICAL} FROM dev)
        UNPIVOT INCLUDE NULLS (value FOR feature IN ({_CATEGORICAL})) GROUP BY ALL),
fil AS (SELECT feature, value, count(*) AS c FROM (SELECT {_CATEGORICAL} FROM filled)
        UNPIVOT INCLUDE NULLS (value FOR feature IN ({_CATEGORICAL})) GROUP BY ALL)
SELECT coalesce(r.feature, f.feature) AS feature, coalesce(r.value, f.value) AS value,
       coalesce(r.c, 0)::BIGINT AS raw_count, coalesce(f.c, 0)::BIGINT AS filled_count
FROM raw r FULL OUTER JOIN fil f ON r.feature = f.feature AND r.value IS NOT DISTINCT FROM f.value
"""


LISTING_DRIFT_SQL = f"""
WITH sales AS (SELECT DISTINCT * FROM homes),
num AS (
    SELECT 1 AS s, 0 AS l, feature, CASE WHEN isnan(x) THEN NULL ELSE x + 0.0 END AS x
    FROM (SELECT {_NUMERIC} FROM sales) UNPIVOT INCLUDE NULLS (x FOR feature IN ({_NUMERIC}))
    UNION ALL
    SELECT 0, 1, feature, CASE WHEN isnan(x) THEN NULL ELSE x + 0.0 END
    FROM (SELECT {_NUMERIC} FROM listings) UNPIVOT INCLUDE NULLS (x FOR feature IN ({_NUMERIC}))),
cat AS (
    SELECT 1 AS s, 0 AS l, feature, x FROM (SELECT {_CATEGORICAL} FROM sales) UNPIVOT INCLUDE NULLS (x FOR feature IN ({_CATEGORICAL}))
    UNION ALL
    SELECT 0, 1, feature, x FROM (SELECT {_CATEGORICAL} FROM listings) UNPIVOT INCLUDE NULLS (x FOR feature IN ({_CATEGORICAL}))),
num_counts AS (SELECT feature, x, sum(s) AS s, sum(l) AS l FROM num WHERE x IS NOT NULL GROUP BY ALL),
num_runs AS (
    SELECT feature, x, s, l, min(x) FILTER (s > 0) OVER f AS low, max(x) FILTER (s > 0) OVER f AS high,
        sum(s) OVER u / nullif(sum(s) OVER f, 0) AS s_upto, sum(l) OVER u / nullif(sum(l) OVER f, 0) AS l_upto
    FROM num_counts WINDOW f AS (PARTITION BY feature), u AS (PARTITION BY feature ORDER BY x)),
cat_counts AS (SELECT feature, x, sum(s) AS s, sum(l) AS l FROM cat WHERE x IS NOT NULL GROUP BY ALL),
cat_shares AS (
    SELECT feature, s, l, s / nullif(sum(s) OVER f, 0) AS s_share, l / nullif(sum(l) OVER f, 0) AS l_share
    FROM cat_counts WINDOW f AS (PARTITION BY feature)),
found AS (
    SELECT feature, max(abs(s_upto - l_upto)) AS distance, sum(CASE WHEN x BETWEEN low AND high THEN 0 ELSE l END) AS unseen FROM num_runs GROUP BY feature
    UNION ALL
    SELECT feature, sum(abs(s_share - l_share)) / 2, sum(CASE WHEN s > 0 THEN 0 ELSE l END) FROM cat_shares GROUP BY feature),
nulls AS (
    SELECT feature, 100.0 * sum(s) FILTER (x IS NULL) / sum(s) AS s_null, 100.0 * sum(l) FILTER (x IS NULL) / sum(l) AS l_null
    FROM (SELECT s, l, feature, x::VARCHAR AS x FROM num UNION ALL SELECT * FROM cat) GROUP BY feature)
SELECT feature, coalesce(s_null, 0) AS sales_null_pct, coalesce(l_null, 0) AS listings_null_pct, distance, coalesce(unseen, 0)::BIGINT AS unseen
FROM nulls LEFT JOIN found USING (feature)
"""

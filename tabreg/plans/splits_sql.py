"""DuckDB SQL stating the split and check jobs, used to test them.

The hash rank is ``('0x' || substr(md5('12648430:<purpose>:' || Id), 1, 15))::BIGINT``;
DuckDB ranks all keys with one window, which is fine for a test.
"""

from tabreg.plans.transforms_sql import _CATEGORICAL

# Distinct sale Ids ranked by the holdout hash; the first ceil(n/5) are held out.
HOLDOUT_CTE = """
ids AS (SELECT DISTINCT Id FROM homes WHERE Id IS NOT NULL),
hranked AS (
  SELECT Id, row_number() OVER (ORDER BY ('0x' || substr(md5('12648430:holdout:' || Id), 1, 15))::BIGINT, Id) AS rn,
         count(*) OVER () AS n
  FROM ids
),
held AS (SELECT Id, rn <= (n + 4) // 5 AS holdout FROM hranked),
dev AS (SELECT homes.* FROM homes JOIN held USING (Id) WHERE NOT holdout)"""

HOLDOUT_SPLIT_SQL = "WITH" + HOLDOUT_CTE + """
SELECT Id, holdout FROM held
"""

EXCLUDE_ROWS_SQL = "WITH" + HOLDOUT_CTE + """,
flagged AS (SELECT DISTINCT Id FROM outlier_flags)
SELECT f.Id, CASE WHEN h.Id IS NULL THEN 'not_found' WHEN h.holdout THEN 'in_holdout' ELSE 'removed' END AS status
FROM flagged f LEFT JOIN held h USING (Id)
"""

# Remaining dev Ids ranked by the fold hash and cut into five blocks.
FOLDS_CTE = HOLDOUT_CTE + """,
remaining AS (SELECT Id FROM held WHERE NOT holdout AND Id NOT IN (SELECT Id FROM outlier_flags)),
franked AS (
  SELECT Id, row_number() OVER (ORDER BY ('0x' || substr(md5('12648430:fold:' || Id), 1, 15))::BIGINT, Id) AS r,
         count(*) OVER () AS n
  FROM remaining
),
folds AS (
  SELECT Id, (CASE WHEN r <= (n % 5) * (n // 5 + 1) THEN (r - 1) // (n // 5 + 1) + 1
                   ELSE (n % 5) + (r - (n % 5) * (n // 5 + 1) - 1) // (n // 5) + 1 END)::INT AS fold
  FROM franked
)"""

ASSIGN_FOLDS_SQL = "WITH" + FOLDS_CTE + """
SELECT Id, fold FROM folds
"""

VALIDATE_TABLE_SQL = """
SELECT count(*)::BIGINT AS row_count, 81::INT AS column_count, count(DISTINCT Id)::BIGINT AS distinct_ids,
       (count(*) - count(DISTINCT Id))::BIGINT AS repeated_id_rows,
       count(*) FILTER (WHERE SalePrice IS NULL OR isnan(SalePrice))::BIGINT AS missing_targets,
       count(*) FILTER (WHERE NOT isnan(SalePrice) AND (SalePrice <= 0 OR isinf(SalePrice)))::BIGINT
         AS nonpositive_targets,
       count(*) = count(DISTINCT Id) AND count(*) FILTER (WHERE SalePrice IS NULL OR isnan(SalePrice)) = 0
         AND count(*) FILTER (WHERE NOT isnan(SalePrice) AND (SalePrice <= 0 OR isinf(SalePrice))) = 0 AS passed
FROM homes
"""

OUTLIER_CANDIDATES_SQL = "WITH" + HOLDOUT_CTE + """
SELECT Id, GrLivArea, SalePrice, SalePrice / GrLivArea AS price_per_sqft,
       coalesce(SalePrice < 300000, false) AS large_but_cheap
FROM (SELECT DISTINCT * FROM dev WHERE GrLivArea > 4000)
"""

INCONSISTENT_NULLS_SQL = "WITH" + HOLDOUT_CTE + """
SELECT DISTINCT Id, 'basement_exposure' AS rule FROM dev WHERE BsmtExposure IS NULL AND TotalBsmtSF > 0
UNION
SELECT DISTINCT Id, 'masonry' FROM dev WHERE MasVnrType IS NULL OR MasVnrArea IS NULL
"""

VALIDATE_SPLIT_SQL = "WITH" + FOLDS_CTE + """,
excluded AS (SELECT DISTINCT f.Id FROM outlier_flags f JOIN held h USING (Id) WHERE NOT h.holdout),
tags AS (SELECT Id, (SELECT count(*) FROM held x WHERE x.Id = i.Id AND x.holdout)
                    + (SELECT count(*) FROM excluded e WHERE e.Id = i.Id)
                    + (SELECT count(*) FROM folds f WHERE f.Id = i.Id) AS sets FROM ids i)
SELECT (SELECT count(*) FROM ids)::BIGINT AS input_ids, (SELECT count(*) FROM held WHERE holdout)::BIGINT AS holdout_ids,
       (SELECT count(*) FROM excluded)::BIGINT AS excluded_ids, (SELECT count(*) FROM folds)::BIGINT AS fold_ids,
       count(*) FILTER (WHERE sets > 1)::BIGINT AS overlap_ids, count(*) FILTER (WHERE sets = 0)::BIGINT AS missing_ids,
       count(*) FILTER (WHERE sets <> 1) = 0 AS passed
FROM tags
"""

UNDOCUMENTED_CODES_SQL = f"""
WITH h AS (SELECT 'homes' AS "table", column_name, value FROM (SELECT {_CATEGORICAL} FROM homes)
           UNPIVOT (value FOR column_name IN ({_CATEGORICAL}))),
l AS (SELECT 'listings' AS "table", column_name, value FROM (SELECT {_CATEGORICAL} FROM listings)
      UNPIVOT (value FOR column_name IN ({_CATEGORICAL}))),
v AS (SELECT * FROM h UNION ALL SELECT * FROM l)
SELECT "table", column_name, value, count(*)::BIGINT AS rows FROM v
WHERE NOT EXISTS (SELECT 1 FROM code_book b WHERE b.column_name = v.column_name AND b.code = v.value)
GROUP BY ALL
"""

"""DuckDB SQL stating the results of the saved-run jobs, used to test them.

The tables are registered as views under their own names.  The weight
searches here score every grid point by brute force over the rows, which
also checks the moment shortcut the Spark jobs use.
"""

# Usable saved predictions: finite positive price, finite prediction, copies once.
USABLE_PREDICTIONS_CTE = """
usable AS (
  SELECT DISTINCT * FROM oof_predictions
  WHERE SalePrice > 0 AND isfinite(SalePrice) AND prediction_log IS NOT NULL AND isfinite(prediction_log)
)"""

REGRESSION_METRICS_SQL = "WITH" + USABLE_PREDICTIONS_CTE + """
SELECT experiment, count(*)::BIGINT AS rows,
       sqrt(avg((prediction_log - ln(SalePrice)) ^ 2)) AS rmse_log,
       avg(abs(exp(prediction_log) - SalePrice)) AS mae_dollars,
       avg((exp(prediction_log) - SalePrice) ^ 2) AS mse_dollars_squared,
       sqrt(avg((exp(prediction_log) - SalePrice) ^ 2)) AS rmse_dollars,
       1 - sum((exp(prediction_log) - SalePrice) ^ 2) / (var_pop(SalePrice) * count(*)) AS r2,
       100 * avg(abs(exp(prediction_log) - SalePrice) / SalePrice) AS mape_pct,
       100 * avg(2 * abs(exp(prediction_log) - SalePrice) / (SalePrice + exp(prediction_log))) AS smape_pct,
       100 * sum(abs(exp(prediction_log) - SalePrice)) / sum(SalePrice) AS wape_pct
FROM usable GROUP BY experiment
"""

CV_SUMMARY_SQL = "WITH" + USABLE_PREDICTIONS_CTE + """,
per_fold AS (
  SELECT experiment, fold, sqrt(avg((prediction_log - ln(SalePrice)) ^ 2)) AS fold_rmse
  FROM usable GROUP BY experiment, fold
)
SELECT experiment, avg(fold_rmse) AS cv_rmse_mean, stddev_pop(fold_rmse) AS cv_rmse_std, count(*)::INT AS models
FROM per_fold GROUP BY experiment
"""

FOLD_ERROR_SUMMARY_SQL = "WITH" + USABLE_PREDICTIONS_CTE + """
SELECT experiment, fold, count(*)::BIGINT AS rows,
       sqrt(avg((prediction_log - ln(SalePrice)) ^ 2)) AS rmse_log,
       avg(abs(prediction_log - ln(SalePrice))) AS mae_log,
       max(abs(prediction_log - ln(SalePrice))) AS max_abs_error_log
FROM usable GROUP BY experiment, fold
"""

LARGEST_ERRORS_SQL = "WITH" + USABLE_PREDICTIONS_CTE + """,
ranked AS (
  SELECT experiment, fold, Id, SalePrice, prediction_log, prediction_log - ln(SalePrice) AS error_log,
         row_number() OVER (PARTITION BY experiment, fold
                            ORDER BY abs(prediction_log - ln(SalePrice)) DESC, Id, SalePrice, prediction_log) AS rank
  FROM usable
)
SELECT experiment, fold, rank::INT AS rank, Id, SalePrice, prediction_log, error_log FROM ranked WHERE rank <= 5
"""

WORST_PREDICTIONS_SQL = "WITH" + USABLE_PREDICTIONS_CTE + """,
ranked AS (
  SELECT experiment, Id, fold, SalePrice, prediction_log - ln(SalePrice) AS error_log,
         row_number() OVER (PARTITION BY experiment
                            ORDER BY abs(prediction_log - ln(SalePrice)) DESC, Id, SalePrice, prediction_log) AS rank
  FROM usable
)
SELECT experiment, rank::INT AS rank, Id, fold, SalePrice, error_log FROM ranked WHERE rank <= 10
"""

PREDICTION_ERRORS_SQL = """
SELECT experiment, model, Id, fold, SalePrice, ln(SalePrice) AS actual_log, prediction_log,
       exp(prediction_log) AS prediction_price, prediction_log - ln(SalePrice) AS error_log,
       abs(prediction_log - ln(SalePrice)) AS abs_error_log, exp(prediction_log) - SalePrice AS error_price
FROM oof_predictions
WHERE SalePrice > 0 AND isfinite(SalePrice) AND prediction_log IS NOT NULL AND isfinite(prediction_log)
"""

REGRESSION_METRICS_BY_NEIGHBORHOOD_SQL = "WITH" + USABLE_PREDICTIONS_CTE + """,
hood AS (
  SELECT Id, min(Neighborhood) AS neighborhood FROM homes GROUP BY Id
  HAVING count(DISTINCT Neighborhood) = 1 AND count(Neighborhood) = count(*)
)
SELECT experiment, neighborhood, count(*)::BIGINT AS rows,
       sqrt(avg((prediction_log - ln(SalePrice)) ^ 2)) AS rmse_log,
       avg(abs(exp(prediction_log) - SalePrice)) AS mae_dollars
FROM usable JOIN hood USING (Id) GROUP BY experiment, neighborhood
"""

# Per-Id alignment of the three runs with the first failed check.
ALIGNMENT_CTE = """
runs AS (SELECT DISTINCT * FROM oof_predictions WHERE model IN ('lasso', 'catboost', 'dnn')),
per AS (
  SELECT Id, count(DISTINCT model)::INT AS models, count(*) AS n_rows,
         count(DISTINCT fold) AS n_folds, count(DISTINCT SalePrice) AS n_prices,
         bool_or(NOT (SalePrice > 0 AND isfinite(SalePrice))) AS bad_price,
         bool_or(prediction_log IS NULL OR NOT isfinite(prediction_log)) AS nonfinite,
         bool_or(NOT coalesce(CASE WHEN SalePrice > 0 AND isfinite(SalePrice)
                                   THEN abs(actual_log - ln(SalePrice)) <= 1e-10 + 1e-10 * abs(ln(SalePrice)) END,
                              false)) AS actual_bad,
         min(fold) AS fold, min(SalePrice) AS SalePrice,
         max(CASE WHEN model = 'lasso' THEN prediction_log END) AS p_lasso,
         max(CASE WHEN model = 'catboost' THEN prediction_log END) AS p_catboost,
         max(CASE WHEN model = 'dnn' THEN prediction_log END) AS p_dnn,
         max(CASE WHEN model = 'lasso' THEN actual_log END) AS a_lasso,
         max(CASE WHEN model = 'catboost' THEN actual_log END) AS a_catboost,
         max(CASE WHEN model = 'dnn' THEN actual_log END) AS a_dnn
  FROM runs GROUP BY Id
),
aligned_all AS (
  SELECT *, CASE WHEN models < 3 THEN 'missing_model' WHEN n_rows > models THEN 'repeated_key'
                 WHEN n_folds > 1 THEN 'fold_mismatch' WHEN n_prices > 1 THEN 'price_mismatch'
                 WHEN bad_price THEN 'invalid_price' WHEN nonfinite THEN 'nonfinite_prediction'
                 WHEN actual_bad THEN 'actual_log_mismatch' END AS problem
  FROM per
),
aligned AS (SELECT * FROM aligned_all WHERE problem IS NULL)"""

ALIGN_PREDICTIONS_SQL = "WITH" + ALIGNMENT_CTE + """
SELECT Id, models, problem FROM aligned_all
"""

BLEND_PREDICTIONS_SQL = "WITH" + ALIGNMENT_CTE + """,
b AS (SELECT Id, fold, SalePrice, 0.400 * p_lasso + 0.275 * p_catboost + 0.325 * p_dnn AS prediction_log FROM aligned)
SELECT Id, fold, SalePrice, ln(SalePrice) AS actual_log, prediction_log, exp(prediction_log) AS prediction_price,
       prediction_log - ln(SalePrice) AS error_log, abs(prediction_log - ln(SalePrice)) AS abs_error_log,
       exp(prediction_log) - SalePrice AS error_price
FROM b
"""

RESIDUAL_CORRELATIONS_SQL = "WITH" + ALIGNMENT_CTE + """,
r AS (SELECT p_lasso - a_lasso AS lasso, p_catboost - a_catboost AS catboost, p_dnn - a_dnn AS dnn FROM aligned),
c AS (SELECT corr(lasso, catboost) AS lc, corr(lasso, dnn) AS ld, corr(catboost, dnn) AS cd FROM r)
SELECT * FROM (VALUES ('lasso', 'lasso'), ('catboost', 'catboost'), ('dnn', 'dnn')) v(model_a, model_b), (SELECT 1.0 AS r)
UNION ALL SELECT 'lasso', 'catboost', lc FROM c UNION ALL SELECT 'catboost', 'lasso', lc FROM c
UNION ALL SELECT 'lasso', 'dnn', ld FROM c UNION ALL SELECT 'dnn', 'lasso', ld FROM c
UNION ALL SELECT 'catboost', 'dnn', cd FROM c UNION ALL SELECT 'dnn', 'catboost', cd FROM c
"""

SEARCH_BLEND_WEIGHTS_SQL = """
WITH runs AS (SELECT DISTINCT * FROM oof_predictions WHERE model IN ('lasso', 'catboost')),
per AS (
  SELECT Id, count(DISTINCT model) AS models, count(*) AS n_rows, count(DISTINCT fold) AS n_folds,
         count(DISTINCT SalePrice) AS n_prices,
         bool_or(NOT (SalePrice > 0 AND isfinite(SalePrice))) AS bad_price,
         bool_or(prediction_log IS NULL OR NOT isfinite(prediction_log)) AS nonfinite,
         bool_or(NOT coalesce(CASE WHEN SalePrice > 0 AND isfinite(SalePrice)
                                   THEN abs(actual_log - ln(SalePrice)) <= 1e-10 + 1e-10 * abs(ln(SalePrice)) END,
                              false)) AS actual_bad,
         max(CASE WHEN model = 'lasso' THEN prediction_log END) AS p_lasso,
         max(CASE WHEN model = 'catboost' THEN prediction_log END) AS p_catboost,
         max(CASE WHEN model = 'lasso' THEN actual_log END) AS a
  FROM runs GROUP BY Id
),
ok AS (SELECT * FROM per WHERE models = 2 AND n_rows = 2 AND n_folds = 1 AND n_prices = 1
       AND NOT bad_price AND NOT nonfinite AND NOT actual_bad),
grid AS (SELECT i / 100.0 AS w_lasso, 1 - i / 100.0 AS w_catboost FROM range(101) t(i)),
scored AS (
  SELECT w_lasso, w_catboost, sqrt(avg((w_lasso * p_lasso + w_catboost * p_catboost - a) ^ 2)) AS rmse_log
  FROM grid, ok GROUP BY w_lasso, w_catboost
)
SELECT rank::INT AS rank, w_lasso, w_catboost, rmse_log FROM (
  SELECT *, row_number() OVER (ORDER BY rmse_log, w_lasso) AS rank FROM scored) WHERE rank <= 10
"""

# All 861 points with weights in steps of 0.025 that sum to one.
SIMPLEX_GRID_CTE = """
grid AS (SELECT i / 40 AS w_lasso, j / 40 AS w_catboost, (40 - i - j) / 40 AS w_dnn
         FROM range(41) t(i), range(41) u(j) WHERE i + j <= 40)"""

OFFLINE_BLEND_SQL = "WITH" + ALIGNMENT_CTE + "," + SIMPLEX_GRID_CTE + """,
scored AS (
  SELECT w_lasso, w_catboost, w_dnn,
         sqrt(avg((w_lasso * p_lasso + w_catboost * p_catboost + w_dnn * p_dnn - a_lasso) ^ 2)) AS rmse_log,
         count(*)::BIGINT AS ids_used
  FROM grid, aligned GROUP BY w_lasso, w_catboost, w_dnn
)
SELECT rank::INT AS rank, w_lasso, w_catboost, w_dnn, rmse_log, ids_used FROM (
  SELECT *, row_number() OVER (ORDER BY rmse_log, w_lasso, w_catboost) AS rank FROM scored) WHERE rank <= 10
"""

CROSS_FIT_BLEND_WEIGHTS_SQL = "WITH" + ALIGNMENT_CTE + "," + SIMPLEX_GRID_CTE + """,
folds AS (SELECT DISTINCT fold FROM aligned),
train AS (
  SELECT f.fold, w_lasso, w_catboost, w_dnn,
         sqrt(avg((w_lasso * p_lasso + w_catboost * p_catboost + w_dnn * p_dnn - a_lasso) ^ 2)) AS train_rmse
  FROM folds f, grid, aligned a WHERE a.fold <> f.fold GROUP BY f.fold, w_lasso, w_catboost, w_dnn
),
best AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY fold ORDER BY train_rmse, w_lasso, w_catboost) AS r
                 FROM train) WHERE r = 1
),
scored AS (
  SELECT b.fold, b.w_lasso, b.w_catboost, b.w_dnn, b.train_rmse,
         sum((b.w_lasso * p_lasso + b.w_catboost * p_catboost + b.w_dnn * p_dnn - a_lasso) ^ 2) AS sse,
         count(*) AS n
  FROM best b JOIN aligned a ON a.fold = b.fold GROUP BY ALL
)
SELECT fold::INT AS fold, w_lasso, w_catboost, w_dnn, train_rmse, sqrt(sse / n) AS fold_rmse,
       sqrt(sum(sse) OVER () / sum(n) OVER ()) AS pooled_rmse
FROM scored
"""

"""DuckDB SQL stating the tuning-trial and history-check jobs, used to test them.

Timestamps are read in UTC and compared without a zone.
"""

# The current row of each trial: latest completion, a null completion counting as earliest.
CURRENT_TRIALS_CTE = """
cur AS (
  SELECT * EXCLUDE (r) FROM (
    SELECT *, row_number() OVER (PARTITION BY study, number
                                 ORDER BY datetime_complete DESC NULLS LAST, trial_id DESC) AS r
    FROM trials) WHERE r = 1
)"""

TRIAL_LEADERBOARD_SQL = "WITH" + CURRENT_TRIALS_CTE + """,
done AS (SELECT * FROM cur WHERE state = 'COMPLETE' AND value IS NOT NULL),
ranked AS (
  SELECT study, number, value, row_number() OVER (PARTITION BY study ORDER BY value, number) AS rank,
         max(CASE WHEN number = 0 THEN value END) OVER (PARTITION BY study) AS baseline_value,
         min(value) OVER (PARTITION BY study ORDER BY number ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
           AS best_so_far
  FROM done
)
SELECT study, rank::INT AS rank, number::INT AS number, value, baseline_value,
       100.0 * (baseline_value - value) / baseline_value AS gain_pct, best_so_far
FROM ranked WHERE rank <= 15
"""

STUDY_PROGRESS_SQL = "WITH" + CURRENT_TRIALS_CTE + """,
best AS (
  SELECT study, number AS best_number, value AS best_value FROM (
    SELECT study, number, value, row_number() OVER (PARTITION BY study ORDER BY value, number) AS r
    FROM cur WHERE state = 'COMPLETE' AND value IS NOT NULL) WHERE r = 1
)
SELECT c.study, split_part(c.study, '_tuning', 1) AS learner, count(DISTINCT number)::INT AS trials,
       count(*) FILTER (WHERE state = 'COMPLETE')::INT AS complete,
       count(*) FILTER (WHERE state = 'PRUNED')::INT AS pruned,
       count(*) FILTER (WHERE state = 'FAIL')::INT AS failed,
       count(*) FILTER (WHERE state = 'RUNNING')::INT AS running,
       b.best_number::INT AS best_number, b.best_value,
       min(datetime_start)::TIMESTAMP AS first_start, max(datetime_complete)::TIMESTAMP AS last_complete
FROM cur c LEFT JOIN best b USING (study) GROUP BY c.study, b.best_number, b.best_value
"""

TRIAL_FOLD_SPREAD_SQL = "WITH" + CURRENT_TRIALS_CTE + """,
s AS (SELECT study, number, list_filter(fold_scores, lambda x: x IS NOT NULL) AS f FROM cur
      WHERE state = 'COMPLETE' AND fold_scores IS NOT NULL)
SELECT study, number::INT AS number, len(f)::INT AS folds, list_avg(f) AS mean_score,
       list_aggregate(f, 'stddev_samp') AS std_score, list_max(f) AS worst_score
FROM s WHERE len(f) >= 2
"""

VALIDATE_HISTORIES_SQL = """
WITH h AS (
  SELECT *, count(*) OVER (PARTITION BY history_id) AS reps,
         list_sort(list_distinct(list(fold) OVER (PARTITION BY experiment_name))) AS folds
  FROM fold_histories
),
f AS (
  SELECT *,
    coalesce(list_bool_or(list_transform(train_rmse, lambda x: coalesce(isnan(x) OR isinf(x), false))), false)
    OR coalesce(list_bool_or(list_transform(validation_rmse, lambda x: coalesce(isnan(x) OR isinf(x), false))), false)
    OR coalesce(list_bool_or(list_transform(learning_rate, lambda x: coalesce(isnan(x) OR isinf(x), false))), false)
      AS non_finite
  FROM h
)
SELECT history_id, 'repeated' AS problem FROM f WHERE reps > 1
UNION SELECT history_id, 'non_finite' FROM f WHERE non_finite
UNION SELECT history_id, 'length_mismatch' FROM f
  WHERE len(train_rmse) <> len(validation_rmse) OR (learning_rate IS NOT NULL AND len(learning_rate) <> len(validation_rmse))
UNION SELECT history_id, 'empty' FROM f WHERE len(validation_rmse) = 0
UNION SELECT history_id, 'fold_set' FROM f WHERE folds <> [1, 2, 3, 4, 5]
"""

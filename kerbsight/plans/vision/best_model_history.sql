-- uses: training_epochs
WITH best AS (
    SELECT DISTINCT ON (run_id) run_id, created_at, epoch AS best_epoch, map50_95 AS best_map50_95
    FROM training_epochs JOIN training_logs USING (run_id) WHERE map50_95 IS NOT NULL ORDER BY map50_95 DESC, line_no
), compared AS (
    SELECT *,
           max(best_map50_95)
               OVER (ORDER BY created_at, run_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS previous_best,
           coalesce(best_map50_95 > previous_best, true) AS is_record
    FROM best
)
SELECT * EXCLUDE (created_at),
       last_value(if(is_record, run_id, NULL) IGNORE NULLS) OVER (ORDER BY created_at, run_id) AS best_run_id
FROM compared

-- uses: latest_batches
WITH runs AS (
    SELECT *, lag(run_id) OVER restarts AS previous_run_id,
           (epoch_us(started_at) - epoch_us(lag(ended_at) OVER restarts)) / 1e6 AS downtime_seconds,
           (SELECT min(batch_id) FROM latest_batches b WHERE b.run_id = r.run_id AND has_data) AS first_data
    FROM stream_runs r WINDOW restarts AS (PARTITION BY query_id ORDER BY started_at, run_id)
), stopped AS (
    SELECT *, (SELECT min(batch_id) FROM latest_batches b
               WHERE b.run_id = r.run_id AND NOT has_data AND batch_id > first_data) AS stop_batch_id
    FROM runs r
)
SELECT run_id, query_id,
       CASE WHEN error_text != '' THEN 'failed' WHEN ended_at IS NULL THEN 'open' WHEN first_data IS NULL THEN 'no_data'
            WHEN stop_batch_id IS NOT NULL THEN 'drained' ELSE 'stopped' END AS ending,
       stop_batch_id, previous_run_id, downtime_seconds,
       (SELECT count(*) FROM latest_batches a JOIN latest_batches b USING (batch_id)
        WHERE a.run_id = r.run_id AND b.run_id = r.previous_run_id) AS repeated_batches
FROM stopped r

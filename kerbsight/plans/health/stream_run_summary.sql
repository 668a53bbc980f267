-- uses: latest_batches
WITH reported AS (
    SELECT run_id, count(*) FILTER (NOT has_data) AS idle, max(reported_at) AS last_report
    FROM latest_batches GROUP BY ALL
), runs AS (
    SELECT run_id, coalesce(idle, 0) AS empty_batches,
           (epoch_us(coalesce(ended_at, last_report)) - epoch_us(started_at)) / 1e6 AS runtime_seconds
    FROM reported FULL JOIN stream_runs USING (run_id)
), filled AS (
    SELECT *, if(isfinite(process_rate), nullif(process_rate, 0), NULL) AS rate FROM latest_batches WHERE has_data
)
SELECT run_id, count(batch_id) AS data_batches, empty_batches, runtime_seconds, min(batch_id) AS first_data_batch,
       max(batch_id) AS last_data_batch, coalesce(sum(num_input_rows), 0)::BIGINT AS total_rows,
       avg(num_input_rows) AS avg_batch_rows, if(runtime_seconds > 0, total_rows / runtime_seconds, NULL) AS throughput,
       coalesce(sum(trigger_ms), 0)::BIGINT AS total_trigger_ms, coalesce(sum(add_ms), 0)::BIGINT AS total_add_ms,
       coalesce(sum(get_ms), 0)::BIGINT AS total_get_ms, avg(trigger_ms) AS avg_trigger_ms, avg(add_ms) AS avg_add_ms,
       avg(get_ms) AS avg_get_ms, avg(rate) AS avg_rate, max(rate) AS peak_rate, min(rate) AS min_rate
FROM runs LEFT JOIN filled USING (run_id) GROUP BY run_id, empty_batches, runtime_seconds

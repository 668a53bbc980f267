-- uses: latest_batches
SELECT run_id, batch_id, (sum(num_input_rows) FILTER (has_data) OVER so_far)::BIGINT AS total_rows,
       batch_id - min(batch_id) FILTER (has_data) OVER so_far + 1 AS batches_since_data,
       (epoch_us(reported_at) - epoch_us(started_at)) / 1e6 AS elapsed_seconds,
       CASE WHEN elapsed_seconds > 0 THEN total_rows / elapsed_seconds WHEN elapsed_seconds <= 0
           THEN 0 END AS overall_rate
FROM latest_batches LEFT JOIN stream_runs USING (run_id)
WINDOW so_far AS (PARTITION BY run_id ORDER BY batch_id) QUALIFY total_rows IS NOT NULL

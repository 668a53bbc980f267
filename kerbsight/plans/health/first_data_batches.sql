-- uses: latest_batches
SELECT run_id, batch_id, row_number() OVER (PARTITION BY run_id ORDER BY batch_id)::INTEGER AS batch_rank,
       num_input_rows,
       if(isfinite(process_rate), process_rate, 0) AS process_rate, trigger_ms,
       greatest(count(*) OVER (PARTITION BY run_id) - 10, 0) AS more_batches
FROM latest_batches WHERE has_data QUALIFY batch_rank <= 10

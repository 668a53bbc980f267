-- uses: latest_batches
SELECT run_id, batch_id, input_rate, process_rate, input_rate - process_rate AS shortfall
FROM latest_batches
WHERE has_data AND isfinite(shortfall) AND input_rate != 0 AND process_rate != 0
    AND process_rate < input_rate * 0.8::DOUBLE

-- The latest report of each batch, with its main phase times.
SELECT DISTINCT ON (run_id, batch_id) *, num_input_rows > 0 AS has_data,
       coalesce(duration_ms['triggerExecution'], 0) AS trigger_ms, coalesce(duration_ms['addBatch'], 0) AS add_ms,
       coalesce(duration_ms['getBatch'], 0) AS get_ms
FROM progress_log ORDER BY reported_at DESC

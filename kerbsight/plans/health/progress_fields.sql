-- uses: latest_batches
SELECT run_id, batch_id, trigger_ms AS trigger_execution_ms, add_ms AS add_batch_ms, get_ms AS get_batch_ms,
       coalesce(list_sum(map_values(duration_ms)), 0)::BIGINT AS total_duration_ms,
       CASE WHEN json_type(offsets, '$.traffic_data') = 'OBJECT'
            THEN len(json_keys(offsets, '$.traffic_data')) END::INTEGER AS partition_count
FROM (SELECT *, CASE WHEN json_valid(start_offset) THEN start_offset END AS offsets FROM latest_batches)

-- uses: latest_batches
SELECT run_id, batch_id, phase, row_number() OVER (PARTITION BY run_id, batch_id ORDER BY phase)::INTEGER AS phase_rank,
       phase_ms
FROM (SELECT run_id, batch_id, unnest(map_keys(duration_ms)) AS phase, unnest(map_values(duration_ms)) AS phase_ms
      FROM latest_batches WHERE has_data)

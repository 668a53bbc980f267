-- uses: track_speeds, frame_occupancy
WITH densities AS (
    SELECT camera_id, floor(epoch_us(frame_time) / 60e6)::BIGINT AS batch_group, avg(density_pct) AS density
    FROM frame_occupancy GROUP BY ALL HAVING density IS NOT NULL
), speeds AS (
    SELECT camera_id, batch_group, avg(avg_speed) AS speed FROM track_speeds WHERE avg_speed > 0 GROUP BY ALL
), fitted AS (
    SELECT camera_id, count(*) AS examples, covar_pop(speed, density) / var_pop(density) AS slope,
           avg(speed) - slope * avg(density) AS free_flow_kmh,
           if(count(DISTINCT speed) > 1, corr(speed, density) ** 2, NULL) AS r_squared
    FROM densities JOIN speeds USING (camera_id, batch_group)
    GROUP BY camera_id HAVING examples >= 3 AND max(density) - min(density) >= 1
)
SELECT camera_id, examples, free_flow_kmh, slope, r_squared,
       if(slope < 0, -free_flow_kmh / slope, NULL) AS jam_density_pct FROM fitted

-- uses: frame_occupancy
WITH camera_days AS (
    SELECT frame_time::DATE AS date, camera_id,
           count(DISTINCT date_trunc('second', frame_time)) FILTER (congested) AS congested_seconds,
           count(DISTINCT date_trunc('second', frame_time)) AS observed_seconds, max(density_pct) AS peak_density_pct
    FROM frame_occupancy GROUP BY ALL
)
SELECT date, row_number() OVER (PARTITION BY date ORDER BY congested_seconds DESC, camera_id)::INTEGER AS day_rank,
       * EXCLUDE (date)
FROM camera_days WHERE congested_seconds > 0 QUALIFY day_rank <= 5

-- uses: track_speeds, frame_occupancy
WITH road AS (
    SELECT camera_id, hour(frame_time)::INTEGER AS hour_of_day, count(DISTINCT frame_time::DATE)::INTEGER AS days,
           count(*) AS frame_count, count(*) FILTER (congested) AS congested_frames, avg(density_pct) AS avg_density_pct
    FROM frame_occupancy GROUP BY ALL
), traffic AS (
    SELECT camera_id, hour(first_time) AS hour_of_day, count(*) AS tracks,
           avg(avg_speed) FILTER (avg_speed > 0) AS avg_speed_kmh
    FROM track_speeds GROUP BY ALL
)
SELECT camera_id, hour_of_day, days, coalesce(tracks, 0) AS vehicles, avg_speed_kmh, frame_count, congested_frames,
       avg_density_pct
FROM road LEFT JOIN traffic USING (camera_id, hour_of_day)

-- uses: track_steps
WITH steps AS (
    SELECT *, 3.6e6 * sqrt((world_x - earlier.world_x) ** 2 + (world_y - earlier.world_y) ** 2)
              / nullif(micros - earlier.micros, 0) AS kmh
    FROM track_steps
)
SELECT camera_id, batch_group, track_id, count(*) AS points, count(*) FILTER (kmh > 0 AND kmh < 150) AS segments,
       coalesce(avg(kmh) FILTER (kmh > 0 AND kmh < 150), 0) AS avg_speed,
       min(frame_time) AS first_time, max(frame_time) AS last_time
FROM steps GROUP BY ALL

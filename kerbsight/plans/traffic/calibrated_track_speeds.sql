-- uses: track_steps, ground_points
WITH steps AS (
    SELECT step.*, 3.6e6 * sqrt((b.calibrated_x - a.calibrated_x) ** 2 + (b.calibrated_y - a.calibrated_y) ** 2)
                   / nullif(micros - earlier.micros, 0) AS kmh
    FROM track_steps step
    JOIN ground_points b ON b.box_id = step.box_id
    LEFT JOIN ground_points a ON a.box_id = earlier.box_id
)
SELECT camera_id, batch_group, track_id, arg_min(class_id, place) AS class_id,
       count(*) FILTER (kmh > 0 AND kmh < 150) AS segments,
       coalesce(avg(kmh) FILTER (kmh > 0 AND kmh < 150), 0) AS avg_speed
FROM steps GROUP BY ALL

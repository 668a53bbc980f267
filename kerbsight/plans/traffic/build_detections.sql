-- uses: label_fallback_boxes, box_overlaps
WITH points AS (
    SELECT *, floor(epoch_us(timestamp) / 60e6)::BIGINT AS batch_group,
           (7 - 0.028 * ((x1 + x2) / 2)) / (1 - 0.012 * y2) AS world_x, (0.04 * y2 - 22) / (1 - 0.012 * y2) AS world_y
    FROM label_fallback_boxes LEFT JOIN box_overlaps USING (camera_id, x1, y1, x2, y2)
), steps AS (
    SELECT *, 3.6e6 * sqrt((world_x - lag(world_x) OVER track) ** 2 + (world_y - lag(world_y) OVER track) ** 2)
              / nullif(epoch_us(timestamp) - epoch_us(lag(timestamp) OVER track), 0) AS kmh
    FROM points WINDOW track AS (PARTITION BY camera_id, batch_group, track_id ORDER BY timestamp, frame_id, object_idx)
)
SELECT frame_id, object_idx, camera_id, timestamp, batch_group, class_id, track_id, world_x, world_y,
       coalesce(overlap_area, 0) AS overlap_area, (x2 - x1) * (y2 - y1) AS bbox_area,
       coalesce(avg(kmh) FILTER (track_id != -1 AND kmh > 0 AND kmh < 150)
                OVER (PARTITION BY camera_id, batch_group, track_id), 0) AS avg_speed
FROM steps

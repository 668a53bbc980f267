-- uses: pixel_boxes, road_pixel_area
-- Counts, density and status of all frames.
WITH counted AS (
    SELECT frame_key, coalesce(sum(width_px * height_px), 0) AS area,
           count(*) FILTER (class_id = 0)::INTEGER AS count_motorbike,
           count(*) FILTER (class_id = 1)::INTEGER AS count_car,
           count(*) FILTER (class_id = 2)::INTEGER AS count_bus,
           count(*) FILTER (class_id = 3)::INTEGER AS count_container
    FROM all_frames LEFT JOIN pixel_boxes USING (frame_key) WHERE validity != 'ERROR' GROUP BY ALL
), sized AS (
    SELECT * EXCLUDE (objects, road_px), coalesce(road_px, 921600) AS road_px
    FROM all_frames LEFT JOIN counted USING (frame_key) LEFT JOIN road_pixel_area USING (camera_id)
)
SELECT *, coalesce(area, 0) / road_px AS density,
       (round_even(coalesce(area, 0) * 10000 / road_px, 0) / 10000)::FLOAT AS rounded_density,
       CASE WHEN validity = 'ERROR' THEN 'ERROR' WHEN density > 0.5 THEN 'JAMMED'
            WHEN density > 0.25 THEN 'CROWDED' ELSE 'NORMAL' END AS traffic_status,
       CASE traffic_status WHEN 'ERROR' THEN 'Invalid frame' WHEN 'JAMMED' THEN 'Jammed!'
            WHEN 'CROWDED' THEN 'Crowded!' END AS alert_message,
       count_motorbike + count_car + count_bus + count_container AS vehicles
FROM sized

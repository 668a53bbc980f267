-- uses: frame_pairs, pixel_boxes
-- Each matched box with its nearest predecessor.
WITH comparable AS MATERIALIZED (
    SELECT box.*, previous_key, previous_frame_id, gap_seconds
    FROM frame_pairs JOIN pixel_boxes box USING (frame_key) WHERE gap_seconds > 0.01 AND gap_seconds < 20
)
SELECT box.frame_key, box.frame_id, box.object_idx, box.class_id, previous_frame_id, earlier.object_idx AS previous_idx,
       sqrt((box.cx - earlier.cx) ** 2 + (box.cy - earlier.cy) ** 2) AS distance_px,
       if(distance_px < 2, 0, distance_px / 20 / gap_seconds * 3.6) AS speed_kmh
FROM comparable box
JOIN pixel_boxes earlier ON earlier.frame_key = previous_key AND earlier.class_id IS NOT DISTINCT FROM box.class_id
WHERE distance_px < 400
QUALIFY row_number() OVER (PARTITION BY box.frame_key, box.object_idx ORDER BY distance_px, previous_idx) = 1

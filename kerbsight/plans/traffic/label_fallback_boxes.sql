-- uses: all_frames, placed_boxes
WITH timed AS (
    FROM all_frames WHERE frame_id IS NOT NULL AND camera_id IS NOT NULL AND micros IS NOT NULL
), labels AS (
    SELECT frame_id, camera_id, micros, unnest(range(len(objects))) AS place, unnest(objects) AS o
    FROM timed ANTI JOIN placed_boxes USING (camera_id, micros)
)
SELECT frame_id, (row_number() OVER (PARTITION BY frame_id ORDER BY box_id) - 1)::INTEGER AS object_idx, camera_id,
       frame_time AS timestamp, 'detector' AS source, class_id, track_id, x1, y1, x2, y2
FROM timed JOIN placed_boxes USING (camera_id, micros)
UNION ALL
SELECT frame_id, place::INTEGER, camera_id, make_timestamp(micros), 'label', o.class_id, -1,
       (b[1] - b[3] / 2) * 1280, (b[2] - b[4] / 2) * 720, (b[1] + b[3] / 2) * 1280, (b[2] + b[4] / 2) * 720
FROM (SELECT *, o.bbox::DOUBLE[] AS b FROM labels)
QUALIFY bool_and(coalesce(len(b) = 4 AND isfinite(o.class_id + b[1] + b[2] + b[3] + b[4]), false))
    OVER (PARTITION BY frame_id)

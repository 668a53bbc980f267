-- uses: placed_boxes
-- Each tracked box with its place in its track and the box before it.
SELECT *, row_number() OVER track AS place, lead(box_id) OVER track IS NULL AS is_last, lag(b) OVER track AS earlier
FROM placed_boxes b WHERE track_id != -1
WINDOW track AS (PARTITION BY camera_id, batch_group, track_id ORDER BY frame_time, box_id)

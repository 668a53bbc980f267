-- The detector's boxes that have a camera, a time and finite corners, with their calendar and ground point.
WITH widened AS (
    SELECT box_id, camera_id, make_timestamp(epoch_us(frame_time)) AS frame_time, class_id, track_id,
           x1::DOUBLE AS x1, y1::DOUBLE AS y1, x2::DOUBLE AS x2, y2::DOUBLE AS y2
    FROM detector_boxes
)
SELECT *, epoch_us(frame_time) AS micros, frame_time::DATE AS date, floor(micros / 60e6)::BIGINT AS batch_group,
       (x1 + x2) / 2 AS u, (7 - 0.028 * u) / (1 - 0.012 * y2) AS world_x, (0.04 * y2 - 22) / (1 - 0.012 * y2) AS world_y
FROM widened WHERE camera_id IS NOT NULL AND frame_time IS NOT NULL AND isfinite(x1 + y1 + x2 + y2)

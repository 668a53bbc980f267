WITH listed AS (
    SELECT camera_id, image_id, unnest(range(len(boxes)))::INTEGER AS object_idx, unnest(boxes) AS box
    FROM frame_archive
)
SELECT camera_id, image_id, object_idx, try_cast(trunc(box[1]) AS INTEGER) AS class_id,
       box[2] AS x, box[3] AS y, box[4] AS w, box[5] AS h
FROM listed
QUALIFY bool_and(coalesce(isfinite(box[1] + box[2] + box[3] + box[4] + box[5]), false))
    OVER (PARTITION BY camera_id, image_id)

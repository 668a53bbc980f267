-- uses: all_frames
-- The boxes of all sound frames in whole pixels.
SELECT frame_key, frame_id, object_idx, o.class_id AS class_id,
       trunc(o.bbox[1]::DOUBLE * 1280)::BIGINT AS cx, trunc(o.bbox[2]::DOUBLE * 720)::BIGINT AS cy,
       trunc(o.bbox[3]::DOUBLE * 1280)::BIGINT AS width_px, trunc(o.bbox[4]::DOUBLE * 720)::BIGINT AS height_px
FROM (SELECT frame_key, frame_id, unnest(range(len(objects)))::INTEGER AS object_idx, unnest(objects) AS o
      FROM all_frames WHERE validity = 'OK')
WHERE len(o.bbox) > 0

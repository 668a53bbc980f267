SELECT id AS camera_id,
       EXISTS (FROM cameras c WHERE c.camera_id = id) AS registered,
       (SELECT count(*) FROM frames f WHERE f.camera_id IS NOT DISTINCT FROM id) AS frame_rows,
       (SELECT count(DISTINCT image_id) FROM frames f WHERE f.camera_id IS NOT DISTINCT FROM id) AS distinct_images,
       (SELECT count(*) FROM detector_boxes b WHERE b.camera_id IS NOT DISTINCT FROM id) AS detections
FROM (SELECT camera_id AS id FROM frames UNION SELECT camera_id FROM detector_boxes UNION SELECT camera_id FROM cameras)

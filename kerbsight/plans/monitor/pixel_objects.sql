-- uses: pixel_boxes
SELECT frame_id, object_idx, class_id,
       CASE class_id WHEN 0 THEN 'motorbike' WHEN 1 THEN 'car' WHEN 2 THEN 'bus' WHEN 3
           THEN 'container' ELSE 'other' END AS class_name,
       cx, cy, width_px, height_px, width_px * height_px AS area_px
FROM pixel_boxes WHERE frame_id IS NOT NULL

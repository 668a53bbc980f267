-- uses: placed_boxes, box_overlaps
SELECT box_id, camera_id, (x2 - x1) * (y2 - y1) AS bbox_area, coalesce(overlap_area, 0) AS overlap_area
FROM placed_boxes LEFT JOIN box_overlaps USING (camera_id, x1, y1, x2, y2)

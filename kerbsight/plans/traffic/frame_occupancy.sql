-- uses: road_overlap, road_union_area
WITH sized AS (
    SELECT camera_id, frame_time, overlap_area, coalesce(road_area, 1) AS road_area
    FROM placed_boxes JOIN road_overlap USING (box_id, camera_id) LEFT JOIN road_union_area USING (camera_id)
)
SELECT camera_id, frame_time, count(*) AS boxes, sum(overlap_area) AS total_overlap, road_area,
       100 * total_overlap / nullif(road_area, 0) AS density_pct, coalesce(density_pct > 50, false) AS congested
FROM sized GROUP BY camera_id, frame_time, road_area

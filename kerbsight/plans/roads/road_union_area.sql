-- uses: road_trapezoids
SELECT camera_id,
       (SELECT count(*) FROM drawn_shapes s WHERE s.geometry_file = c.geometry_file AND point_count >= 3)::INTEGER
           AS polygons,
       CASE WHEN geometry_file IN (SELECT geometry_file FROM road_geometry) THEN (
           SELECT coalesce(sum(
               (bottom - top) * (right_base - left_base + (right_lean - left_lean) * (top + bottom) / 2)), 0)
           FROM road_trapezoids t WHERE t.geometry_file = c.geometry_file
       ) ELSE 1 END AS road_area
FROM cameras c

-- uses: drawn_shapes
SELECT camera_id, shape_idx, geometry_file, label, point_count,
       coalesce(label IN ('road', camera_id), false) AS used_live, point_count >= 3 AS used_batch
FROM cameras JOIN drawn_shapes USING (geometry_file)
WHERE used_live OR used_batch

-- uses: drawn_edges
SELECT geometry_file, shape_idx, s.label, s.point_count, min(xa) AS min_x, min(ya) AS min_y, max(xa) AS max_x,
       max(ya) AS max_y,
       CASE WHEN s.point_count < 3 THEN 0 ELSE abs(sum((xb - xa) * (ya + yb))) / 2 END AS area
FROM drawn_shapes s LEFT JOIN drawn_edges USING (geometry_file, shape_idx)
GROUP BY geometry_file, shape_idx, s.label, s.point_count

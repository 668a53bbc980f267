-- uses: drawn_shapes
-- The edges of every closed outline.
SELECT geometry_file, shape_idx, label, point_count, a[1] AS xa, a[2] AS ya, b[1] AS xb, b[2] AS yb
FROM (SELECT *, unnest(points) AS a, unnest(points[2:] || points[:1]) AS b FROM drawn_shapes)

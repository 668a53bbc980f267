-- The shapes of all readable geometry files.
WITH files AS (
    SELECT geometry_file, from_json(CASE WHEN json_valid(json_text) THEN json_text END,
                                    '{"shapes": [{"label": "VARCHAR", "points": [["DOUBLE"]]}]}').shapes AS shapes
    FROM road_geometry
), listed AS (
    SELECT geometry_file, unnest(range(len(shapes)))::INTEGER AS shape_idx, unnest(shapes) AS shape FROM files
)
SELECT geometry_file, shape_idx, shape.label AS label, shape.points AS points,
       coalesce(len(shape.points), 0)::INTEGER AS point_count
FROM listed

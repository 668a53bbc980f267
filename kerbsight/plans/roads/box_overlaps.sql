-- uses: placed_boxes, label_fallback_boxes, road_trapezoids
-- The road overlap of each distinct rectangle. The shared width is linear between the rows where two sides meet.
WITH rectangles AS (
    SELECT *, least(x1, x2) AS x_from, greatest(x1, x2) AS x_to FROM (
        SELECT camera_id, x1, y1, x2, y2 FROM placed_boxes
        UNION SELECT camera_id, x1, y1, x2, y2 FROM label_fallback_boxes)
), met AS (
    SELECT *, greatest(top, least(y1, y2)) AS y_from, least(bottom, greatest(y1, y2)) AS y_to
    FROM rectangles JOIN cameras USING (camera_id) JOIN road_trapezoids USING (geometry_file) WHERE y_from < y_to
), bent AS (
    SELECT *, list_sort([y_from, y_to] || list_filter(
        [(x_from - left_base) / left_lean, (x_to - left_base) / left_lean,
         (x_from - right_base) / right_lean, (x_to - right_base) / right_lean],
        lambda y: y > y_from AND y < y_to)) AS bends
    FROM met
), strips AS (
    SELECT *, unnest(bends[:-2]) AS a, unnest(bends[2:]) AS b FROM bent
)
SELECT camera_id, x1, y1, x2, y2, sum((b - a) * greatest(0,
    least(x_to, right_base + right_lean * (a + b) / 2)
        - greatest(x_from, left_base + left_lean * (a + b) / 2))) AS overlap_area
FROM strips GROUP BY ALL HAVING overlap_area >= 0.001

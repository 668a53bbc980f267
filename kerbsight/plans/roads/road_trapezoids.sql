-- uses: drawn_edges
-- The union of each file's polygons as disjoint trapezoids between two rows and two lines x = base + lean * y.
WITH edges AS MATERIALIZED (
    SELECT geometry_file, shape_idx, row_number() OVER () AS edge, least(ya, yb) AS y_from, greatest(ya, yb) AS y_to,
           (xb - xa) / (yb - ya) AS lean, xa - lean * ya AS base
    FROM drawn_edges WHERE point_count >= 3 AND ya != yb
), cuts AS (
    SELECT geometry_file, unnest([y_from, y_to]) AS y FROM edges
    UNION
    SELECT geometry_file, (b.base - a.base) / (a.lean - b.lean) AS y FROM edges a JOIN edges b USING (geometry_file)
    WHERE a.lean > b.lean AND y > greatest(a.y_from, b.y_from) AND y < least(a.y_to, b.y_to)
), bands AS (
    SELECT geometry_file, y AS top, lead(y) OVER (PARTITION BY geometry_file ORDER BY y) AS bottom FROM cuts
), sides AS MATERIALIZED (
    SELECT *,
           row_number() OVER (PARTITION BY geometry_file, top ORDER BY base + lean * (top + bottom) / 2, edge) AS place
    FROM bands JOIN edges USING (geometry_file) WHERE y_from <= top AND bottom <= y_to
)
SELECT l.geometry_file, l.top, l.bottom, l.base AS left_base, l.lean AS left_lean, r.base AS right_base,
       r.lean AS right_lean
FROM sides l JOIN sides r ON l.geometry_file = r.geometry_file AND l.top = r.top AND r.place = l.place + 1
WHERE EXISTS (
    SELECT shape_idx FROM sides s WHERE s.geometry_file = l.geometry_file AND s.top = l.top AND s.place <= l.place
    GROUP BY shape_idx HAVING count(*) % 2 = 1)

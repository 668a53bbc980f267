-- uses: drawn_edges
WITH edges AS (
    SELECT camera_id, shape_idx, trunc(xa) AS xa, trunc(ya) AS ya, trunc(xb) AS xb, trunc(yb) AS yb
    FROM cameras JOIN drawn_edges USING (geometry_file) WHERE label IN ('road', camera_id)
), crossings AS (
    SELECT camera_id, shape_idx, y, (xa * (yb - y) + xb * (y - ya)) / (yb - ya) AS x,
           (row_number() OVER (PARTITION BY camera_id, shape_idx, y ORDER BY x) + 1) // 2 AS pair
    FROM edges JOIN range(720) AS pixel_rows(y) ON y > least(ya, yb) AND y <= greatest(ya, yb)
), spans AS (
    SELECT camera_id, y, ceil(min(x)) AS first_x, floor(max(x)) AS last_x
    FROM crossings GROUP BY camera_id, shape_idx, y, pair
    UNION ALL
    SELECT camera_id, ya, if(ya = yb, least(xa, xb), xa), if(ya = yb, greatest(xa, xb), xa)
    FROM edges WHERE ya BETWEEN 0 AND 719
), changes AS (
    SELECT camera_id, y, least(greatest(unnest([first_x, last_x + 1]), 0), 1280) AS x, unnest([1, -1]) AS change
    FROM spans
), stretches AS (
    SELECT camera_id, sum(change) OVER along AS layers, lead(x) OVER along - x AS pixels
    FROM changes WINDOW along AS (PARTITION BY camera_id, y ORDER BY x)
), covered AS (
    SELECT camera_id, sum(pixels) AS pixels FROM stretches WHERE layers > 0 AND pixels > 0 GROUP BY ALL
)
SELECT camera_id, coalesce(pixels, 921600)::INTEGER AS road_px, pixels IS NULL AS is_default
FROM cameras LEFT JOIN covered USING (camera_id)

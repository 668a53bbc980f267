-- uses: placed_boxes
WITH RECURSIVE hot AS MATERIALIZED (
    SELECT *, sum(held) OVER (PARTITION BY camera_id) AS camera_boxes
    FROM (SELECT camera_id, floor(u / 20)::BIGINT AS x, floor(y2 / 20)::BIGINT AS y, count(*) AS held
          FROM placed_boxes GROUP BY ALL)
    QUALIFY held >= 2 * avg(held) OVER (PARTITION BY camera_id)
), neighbours AS MATERIALIZED (
    SELECT camera_id, a.x, a.y, b.x AS next_x, b.y AS next_y
    FROM hot a JOIN hot b USING (camera_id) WHERE abs(a.x - b.x) <= 1 AND abs(a.y - b.y) <= 1
), reached AS (
    SELECT camera_id, x, y, [y, x] AS origin FROM hot
    UNION
    SELECT camera_id, next_x, next_y, origin FROM reached JOIN neighbours USING (camera_id, x, y)
)
SELECT camera_id, origin[2] AS cell_x, origin[1] AS cell_y, count(*) AS cells, sum(held)::BIGINT AS boxes,
       max(held) AS peak_boxes, sum(held) / max(camera_boxes) AS box_share
FROM hot JOIN (SELECT camera_id, x, y, min(origin) AS origin FROM reached GROUP BY ALL) USING (camera_id, x, y)
GROUP BY ALL

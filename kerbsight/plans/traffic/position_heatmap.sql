-- uses: placed_boxes
WITH spanned AS (
    SELECT *, min(world_x) OVER grid AS low_x, max(world_x) OVER grid - min(world_x) OVER grid AS span_x,
           min(world_y) OVER grid AS low_y, max(world_y) OVER grid - min(world_y) OVER grid AS span_y
    FROM placed_boxes WINDOW grid AS (PARTITION BY date, camera_id)
), binned AS (
    SELECT *, if(span_x = 0, 25, least(floor((world_x - low_x) / span_x * 50), 49))::INTEGER AS bin_x,
           if(span_y = 0, 25, least(floor((world_y - low_y) / span_y * 50), 49))::INTEGER AS bin_y
    FROM spanned
)
SELECT date, camera_id, bin_x, bin_y, count(*) AS points,
       low_x + if(span_x = 0, 0.01, (bin_x + 0.5) * span_x / 50) AS centre_x,
       low_y + if(span_y = 0, 0.01, (bin_y + 0.5) * span_y / 50) AS centre_y
FROM binned GROUP BY ALL

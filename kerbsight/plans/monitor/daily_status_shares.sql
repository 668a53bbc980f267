-- uses: frame_ratings
SELECT CASE WHEN date IS NULL THEN 'all' WHEN camera_id IS NULL THEN 'day' ELSE 'camera' END AS level, date, camera_id,
       count(*) FILTER (traffic_status = 'NORMAL') AS normal_frames,
       count(*) FILTER (traffic_status = 'CROWDED') AS crowded_frames,
       count(*) FILTER (traffic_status = 'JAMMED') AS jammed_frames,
       count(*) FILTER (traffic_status = 'ERROR') AS error_frames,
       jammed_frames / nullif(count(*) - error_frames, 0) AS jammed_share,
       sum(density) / nullif(count(*) - error_frames, 0) AS avg_density
FROM (SELECT *, make_timestamp(micros)::DATE AS date FROM frame_ratings)
WHERE frame_id IS NOT NULL AND camera_id IS NOT NULL AND micros IS NOT NULL
GROUP BY ROLLUP (date, camera_id) HAVING count(*) > 0

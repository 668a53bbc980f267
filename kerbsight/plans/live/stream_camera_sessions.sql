-- uses: all_frames
WITH marked AS (
    SELECT camera_id, micros,
           if(micros - lag(micros) OVER (PARTITION BY camera_id ORDER BY micros) < 30e6, NULL, micros) AS opening
    FROM all_frames WHERE frame_id IS NOT NULL AND camera_id IS NOT NULL AND micros IS NOT NULL
)
SELECT camera_id, make_timestamp(opened) AS started_at, make_timestamp(max(micros)) AS last_seen_at,
       count(*) AS frame_count,
       (count(*) - 1) * 1e6 / nullif(max(micros) - opened, 0) AS frames_per_second
FROM (SELECT *, max(opening) OVER (PARTITION BY camera_id ORDER BY micros) AS opened FROM marked)
GROUP BY camera_id, opened

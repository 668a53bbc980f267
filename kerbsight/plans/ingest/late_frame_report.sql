-- uses: all_frames
WITH arrivals AS (
    SELECT camera_id, nullif(max(micros) OVER (PARTITION BY camera_id ORDER BY frame_id) - micros, 0) / 1e6 AS late
    FROM all_frames WHERE frame_id IS NOT NULL AND camera_id IS NOT NULL AND micros IS NOT NULL
)
SELECT camera_id, count(*) AS timed_frames, count(late) AS late_frames, count(*) FILTER (late >= 20) AS stale_frames,
       avg(late) AS avg_late_seconds, max(late) AS max_late_seconds
FROM arrivals GROUP BY ALL

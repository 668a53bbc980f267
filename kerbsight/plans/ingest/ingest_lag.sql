-- uses: all_frames
SELECT camera_id, date_trunc('hour', make_timestamp(epoch_us(appended_at))) AS hour_start, count(*) AS frames,
       avg(lag) AS avg_lag_seconds, max(lag) AS max_lag_seconds, count(*) FILTER (lag > 15) AS overdue_frames,
       count(*) FILTER (lag < 0) AS early_frames
FROM (SELECT *, (epoch_us(appended_at) - micros) / 1e6 AS lag FROM all_frames)
WHERE camera_id IS NOT NULL AND lag IS NOT NULL GROUP BY ALL

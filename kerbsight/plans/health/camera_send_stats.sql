SELECT camera_id, count(*) AS total_frames, avg(send_seconds) AS avg_seconds, min(send_seconds) AS min_seconds,
       max(send_seconds) AS max_seconds, count(*) FILTER (send_seconds > 0.05) AS frames_blocked,
       sum(if(send_seconds > 0.05, send_seconds, 0)) AS blocked_seconds,
       100 * frames_blocked / total_frames AS blocked_pct,
       count(*) FILTER (send_seconds > 0.2) AS frames_flagged
FROM send_log WHERE isfinite(send_seconds) GROUP BY camera_id

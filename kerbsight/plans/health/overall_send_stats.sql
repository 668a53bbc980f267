SELECT count(DISTINCT camera_id) AS total_cameras, count(*) AS total_frames,
       coalesce(epoch_us(max(sent_at)) - epoch_us(min(sent_at)), 0) / 1e6 AS span_seconds,
       total_frames / nullif(span_seconds, 0) AS frames_per_second, coalesce(avg(send_seconds), 0) AS avg_seconds,
       coalesce(min(send_seconds), 0) AS min_seconds, coalesce(max(send_seconds), 0) AS max_seconds,
       count(*) FILTER (send_seconds > 0.05) AS frames_blocked,
       coalesce(sum(send_seconds) FILTER (send_seconds > 0.05), 0) AS blocked_seconds,
       100 * frames_blocked / nullif(total_frames, 0) AS blocked_pct
FROM send_log WHERE isfinite(send_seconds)

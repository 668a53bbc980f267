SELECT n AS total_frames, coalesce(sorted[n * 50 // 100 + 1], 0) AS p50_seconds,
       coalesce(sorted[n * 95 // 100 + 1], 0) AS p95_seconds, coalesce(sorted[n * 99 // 100 + 1], 0) AS p99_seconds
FROM (SELECT count(*) AS n, list(send_seconds ORDER BY send_seconds) AS sorted
      FROM send_log WHERE isfinite(send_seconds))

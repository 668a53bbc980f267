-- uses: frame_occupancy
SELECT frame_time::DATE AS date, camera_id, hour(frame_time)::INTEGER AS "hour", count(*) AS congested_frames,
       count(DISTINCT date_trunc('second', frame_time)) AS congested_seconds, max(frame_time) AS last_congested_at
FROM frame_occupancy WHERE congested GROUP BY ALL

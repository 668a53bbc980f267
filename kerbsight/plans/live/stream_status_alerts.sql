-- uses: timed_ratings
WITH accepted AS (
    FROM timed_ratings
    QUALIFY coalesce(micros > max(micros) OVER (
        PARTITION BY camera_id ORDER BY frame_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), true)
)
SELECT frame_id, camera_id, make_timestamp(micros) AS event_time,
       lag(traffic_status, 1, 'NORMAL') OVER (PARTITION BY camera_id ORDER BY frame_id) AS old_status,
       traffic_status AS new_status, density
FROM accepted QUALIFY old_status != new_status

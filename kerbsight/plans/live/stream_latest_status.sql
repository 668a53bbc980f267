-- uses: timed_ratings
SELECT camera_id, frame_id, make_timestamp(micros) AS event_time, traffic_status, density, vehicles,
       count(*) OVER (PARTITION BY camera_id) AS frames_seen
FROM timed_ratings QUALIFY row_number() OVER (PARTITION BY camera_id ORDER BY micros DESC, frame_id DESC) = 1

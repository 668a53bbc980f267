-- uses: timed_ratings
WITH marked AS (
    SELECT *,
           NOT coalesce(lag(traffic_status) OVER feed = 'JAMMED' AND micros - lag(micros) OVER feed < 20e6, false)
               AS opens
    FROM timed_ratings WINDOW feed AS (PARTITION BY camera_id ORDER BY micros, frame_id)
), assigned AS (
    SELECT *, last_value(if(opens, frame_id, NULL) IGNORE NULLS)
                  OVER (PARTITION BY camera_id ORDER BY micros, frame_id) AS first_frame_id
    FROM marked WHERE traffic_status = 'JAMMED'
)
SELECT first_frame_id, camera_id, make_timestamp(min(micros)) AS started_at, make_timestamp(max(micros)) AS ended_at,
       (max(micros) - min(micros)) / 1e6 AS seconds, count(*) AS jammed_frames, max(density) AS peak_density
FROM assigned GROUP BY ALL

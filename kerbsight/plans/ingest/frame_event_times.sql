-- uses: all_frames
SELECT frame_id, make_timestamp(micros) AS event_time, event_time::DATE AS date,
       (hour(event_time) * 3600 + minute(event_time) * 60 + second(event_time)) / 3600 AS hour_of_day,
       (epoch(date_trunc('minute', event_time)) / 60)::BIGINT AS batch_group
FROM all_frames WHERE frame_id IS NOT NULL

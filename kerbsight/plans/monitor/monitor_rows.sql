-- uses: frame_ratings, frame_speeds
-- The rounded monitor row of every frame.
SELECT frame_id, topic_partition, log_offset, camera_id, time_text AS timestamp, traffic_status,
       rounded_density AS density,
       alert_message, count_motorbike, count_car, count_bus, count_container,
       (round_even(COLUMNS('^speed_.*') * 100, 0) / 100)::FLOAT AS '\0'
FROM frame_ratings LEFT JOIN frame_speeds USING (frame_key)

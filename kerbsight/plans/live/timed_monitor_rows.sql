-- uses: live_monitor_stream, all_frames
-- The live monitor's rows with their event time and their time of arrival.
SELECT live_monitor_stream.*, make_timestamp(micros) AS event_time, make_timestamp(epoch_us(appended_at)) AS arrived_at
FROM live_monitor_stream
JOIN (SELECT topic_partition, log_offset, micros FROM all_frames) USING (topic_partition, log_offset)
JOIN frame_log USING (topic_partition, log_offset)

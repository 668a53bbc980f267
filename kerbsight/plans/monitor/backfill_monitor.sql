-- uses: monitor_rows
SELECT * EXCLUDE (topic_partition, log_offset) FROM monitor_rows WHERE frame_id IS NOT NULL

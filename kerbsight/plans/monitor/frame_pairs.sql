-- uses: all_frames
-- Usable frames with their predecessors: by offset within a partition of the topic, and by time once landed.
SELECT frame_key, frame_id, lag(frame_key) OVER feed AS previous_key, lag(frame_id) OVER feed AS previous_frame_id,
       (micros - lag(micros) OVER feed) / 1e6 AS gap_seconds
FROM all_frames WHERE validity = 'OK' AND micros IS NOT NULL
WINDOW feed AS (PARTITION BY topic_partition, camera_id ORDER BY log_offset, micros, image_id NULLS FIRST, frame_id)

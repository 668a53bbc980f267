-- uses: monitor_rows
SELECT * EXCLUDE (frame_id) FROM monitor_rows WHERE frame_id IS NULL

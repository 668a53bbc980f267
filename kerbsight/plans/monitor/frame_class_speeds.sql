-- uses: frame_speeds
SELECT frame_id, speed_motorbike, speed_car, speed_bus, speed_container
FROM all_frames LEFT JOIN frame_speeds USING (frame_key) WHERE frame_id IS NOT NULL

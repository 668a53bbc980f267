-- uses: box_moves
-- The class speeds of all frames that are not malformed.
SELECT frame_key,
       coalesce(avg(speed_kmh) FILTER (class_id = 0), 0) AS speed_motorbike,
       coalesce(avg(speed_kmh) FILTER (class_id = 1), 0) AS speed_car,
       coalesce(avg(speed_kmh) FILTER (class_id = 2), 0) AS speed_bus,
       coalesce(avg(speed_kmh) FILTER (class_id = 3), 0) AS speed_container
FROM all_frames LEFT JOIN box_moves USING (frame_key) WHERE validity != 'ERROR' GROUP BY ALL

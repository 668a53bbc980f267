-- uses: windowed_boxes
SELECT window_start, window_end, camera_id, count(*) AS boxes, count(DISTINCT frame_time) AS frame_count,
       count(DISTINCT track_id) FILTER (class_id = 0) AS unique_motorcycle_count,
       count(DISTINCT track_id) FILTER (class_id = 1) AS unique_car_count,
       count(DISTINCT track_id) FILTER (class_id = 2) AS unique_bus_count,
       count(DISTINCT track_id) FILTER (class_id = 3) AS unique_truck_count
FROM windowed_boxes GROUP BY ALL

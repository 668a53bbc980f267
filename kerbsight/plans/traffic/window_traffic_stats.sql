-- uses: window_class_stats, frame_occupancy
WITH densities AS (
    SELECT window_start, camera_id, avg(density_pct) AS avg_density_pct
    FROM (SELECT DISTINCT window_start, camera_id, frame_time FROM windowed_boxes)
    JOIN frame_occupancy USING (camera_id, frame_time) GROUP BY ALL
), classes AS (
    SELECT window_start, window_end, camera_id, count(*) AS present,
           map_from_entries(list((class_id, unique_count))) AS counts,
           map_from_entries(list((class_id, avg_speed))) AS speeds
    FROM window_class_stats GROUP BY ALL
)
SELECT window_start, window_end, camera_id,
       coalesce(counts[0], 0) AS unique_motorcycle_count, coalesce(counts[1], 0) AS unique_car_count,
       coalesce(counts[2], 0) AS unique_bus_count, coalesce(counts[3], 0) AS unique_truck_count,
       coalesce(speeds[0], 0) / present AS avg_speed_motorcycle_kmh,
       coalesce(speeds[1], 0) / present AS avg_speed_car_kmh,
       coalesce(speeds[2], 0) / present AS avg_speed_bus_kmh, coalesce(speeds[3], 0) / present AS avg_speed_truck_kmh,
       coalesce(speeds[0], 0) AS mean_speed_motorcycle_kmh, coalesce(speeds[1], 0) AS mean_speed_car_kmh,
       coalesce(speeds[2], 0) AS mean_speed_bus_kmh, coalesce(speeds[3], 0) AS mean_speed_truck_kmh, avg_density_pct
FROM classes JOIN densities USING (window_start, camera_id)

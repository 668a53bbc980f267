-- uses: frame_ratings
SELECT frame_id, road_px, density, traffic_status, alert_message, count_motorbike, count_car, count_bus, count_container
FROM frame_ratings WHERE frame_id IS NOT NULL

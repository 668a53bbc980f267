-- uses: track_speeds
SELECT date, camera_id, count(*) AS detections, count(DISTINCT track_id) AS total_vehicles_all_types,
       avg(coalesce(avg_speed, 0)) AS avg_speed_day, max(box_id) AS last_box_id
FROM placed_boxes LEFT JOIN track_speeds USING (camera_id, batch_group, track_id) GROUP BY ALL

-- uses: windowed_boxes, track_speeds
SELECT window_start, window_end, camera_id, class_id, count(*) AS unique_count, avg(coalesce(avg_speed, 0)) AS avg_speed
FROM (SELECT DISTINCT ON (window_start, camera_id, class_id, track_id) *
      FROM windowed_boxes ORDER BY frame_time, box_id)
LEFT JOIN track_speeds USING (camera_id, batch_group, track_id)
GROUP BY ALL

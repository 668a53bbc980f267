-- uses: track_steps
SELECT camera_id, date_trunc('hour', frame_time) AS hour_start, class_id,
       if(y2 > earlier.y2, 'down', 'up') AS direction,
       count(*) AS vehicles
FROM (SELECT DISTINCT ON (camera_id, batch_group, track_id) * FROM track_steps
      WHERE micros > earlier.micros AND least(y2, earlier.y2) < 360 AND greatest(y2, earlier.y2) >= 360 ORDER BY place)
GROUP BY ALL

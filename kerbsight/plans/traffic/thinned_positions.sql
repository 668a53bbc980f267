-- uses: placed_boxes
SELECT box_id, date, camera_id,
       row_number() OVER (PARTITION BY date, camera_id ORDER BY frame_time, box_id) AS point_rank,
       world_x, world_y
FROM placed_boxes QUALIFY count(*) OVER (PARTITION BY date, camera_id) <= 3000 OR point_rank % 2 = 1

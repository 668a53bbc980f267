SELECT frame_id, camera_id, image_id,
       row_number() OVER (PARTITION BY camera_id ORDER BY image_id NULLS FIRST, frame_id) AS row_num,
       if(row_num <= 100, 'val', 'train') AS split
FROM frames

SELECT camera_id, image_id, time_text, min(frame_id) AS frame_id FROM frames GROUP BY ALL

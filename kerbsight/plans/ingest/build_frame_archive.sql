-- uses: winning_uploads
SELECT camera_id, image_id, image.file_path AS image_path, sha256(image.file_bytes) AS image_sha256,
       len(label.boxes)::INTEGER AS box_count,
       CASE WHEN box_count = 0
           THEN 0 ELSE list_sum(list_transform(label.boxes, lambda box: box[4] * box[5])) END AS box_area,
       (len(label.lines) - box_count)::INTEGER AS bad_lines
FROM (FROM winning_uploads WHERE ending = 'png') AS image
LEFT JOIN (FROM winning_uploads WHERE ending = 'txt') AS label USING (camera_id, image_id)

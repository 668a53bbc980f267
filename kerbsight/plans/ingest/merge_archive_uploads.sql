-- uses: winning_uploads
SELECT camera_id, image_id,
       CASE WHEN old.camera_id IS NULL THEN 'inserted'
            WHEN coalesce(png.file_path, txt.file_path) IS NULL THEN 'kept' ELSE 'updated' END AS action,
       make_timestamp(epoch_us(CASE WHEN old.camera_id IS NULL THEN png.modified_at ELSE old.captured_at END))
           AS captured_at,
       sha256(coalesce(png.file_bytes, old.image)) AS image_sha256,
       len(coalesce(txt.boxes, old.boxes))::INTEGER AS box_count
FROM frame_archive AS old
FULL JOIN (FROM winning_uploads WHERE ending = 'png') AS png USING (camera_id, image_id)
LEFT JOIN (FROM winning_uploads WHERE ending = 'txt') AS txt USING (camera_id, image_id)

-- uses: stitch_tracks
SELECT date, placed_boxes.camera_id, count(DISTINCT vehicle_id) AS vehicles, count(*) AS tracks
FROM stitch_tracks JOIN placed_boxes ON box_id = vehicle_id GROUP BY ALL

-- uses: placed_boxes
-- Each box once for each of its two sliding windows.
SELECT *, time_bucket(INTERVAL 30 SECOND, frame_time) - to_seconds(back) AS window_start,
       window_start + INTERVAL 1 MINUTE AS window_end
FROM (SELECT *, unnest([0, 30]) AS back FROM placed_boxes)

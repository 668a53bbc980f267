-- uses: track_steps, road_overlap
WITH spells AS (
    SELECT *, max(if(sqrt((u - earlier.u) ** 2 + (y2 - earlier.y2) ** 2) < 2, NULL, place))
                  OVER (PARTITION BY camera_id, batch_group, track_id ORDER BY place) AS spell
    FROM track_steps JOIN road_overlap USING (box_id, camera_id)
)
SELECT arg_min(box_id, place) AS first_box_id, camera_id, track_id, arg_min(class_id, place) AS class_id,
       min(frame_time) AS started_at, (max(micros) - min(micros)) / 1e6 AS seconds, count(*) AS boxes,
       arg_min(overlap_area > bbox_area / 2, place) AS on_road
FROM spells GROUP BY camera_id, batch_group, track_id, spell HAVING seconds >= 10

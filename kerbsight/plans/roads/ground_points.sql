-- uses: placed_boxes
WITH calibrated AS (
    SELECT *,
           coalesce(len(homography) = 9 AND len(list_filter(homography, lambda v: isfinite(v))) = 9, false)
               AS own_matrix,
           if(own_matrix, homography, [-0.028, 0, 7, 0, 0.04, -22, 0, -0.012, 1]::DOUBLE[]) AS h,
           nullif(h[7] * u + h[8] * y2 + h[9], 0) AS depth
    FROM placed_boxes LEFT JOIN cameras USING (camera_id)
)
SELECT box_id, world_x, world_y, (h[1] * u + h[2] * y2 + h[3]) / depth AS calibrated_x,
       (h[4] * u + h[5] * y2 + h[6]) / depth AS calibrated_y, own_matrix
FROM calibrated

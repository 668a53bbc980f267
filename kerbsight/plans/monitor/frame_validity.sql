-- uses: all_frames
SELECT frame_id, validity,
       CASE validity WHEN 'OK' THEN len(list_filter(objects, lambda o: len(o.bbox) > 0)) WHEN 'EMPTY'
           THEN 0 END::INTEGER AS box_count,
       first_bad_idx
FROM all_frames WHERE frame_id IS NOT NULL

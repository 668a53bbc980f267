-- uses: frame_pairs
SELECT frame_id, previous_frame_id, gap_seconds, coalesce(gap_seconds > 0.01 AND gap_seconds < 20, false) AS usable_gap
FROM frames LEFT JOIN frame_pairs USING (frame_id)

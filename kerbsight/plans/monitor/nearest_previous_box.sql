-- uses: box_moves
SELECT * EXCLUDE (frame_key) FROM box_moves WHERE frame_id IS NOT NULL

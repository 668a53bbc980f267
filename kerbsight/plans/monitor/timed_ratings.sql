-- uses: frame_ratings
-- The landed frames that have a camera and a time and are not malformed.
FROM frame_ratings WHERE frame_id IS NOT NULL AND camera_id IS NOT NULL AND micros IS NOT NULL AND validity != 'ERROR'

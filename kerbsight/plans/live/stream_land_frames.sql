-- uses: all_frames
WITH records AS (
    SELECT CASE WHEN camera_id IS NULL THEN 'no_camera' WHEN micros IS NULL
               THEN 'bad_time' ELSE 'landed' END AS outcome, *
    FROM all_frames WHERE frame_id IS NULL
    UNION ALL BY NAME
    SELECT 'corrupt' AS outcome, appended_at FROM topic_messages WHERE corrupt
)
SELECT outcome, make_timestamp(if(outcome = 'landed', micros, epoch_us(appended_at)))::DATE AS date, camera_id,
       count(*) AS records, coalesce(sum(len(objects)), 0)::BIGINT AS object_count
FROM records GROUP BY ALL

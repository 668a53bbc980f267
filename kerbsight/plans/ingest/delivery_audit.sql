-- uses: topic_messages
WITH sends AS (
    SELECT DISTINCT camera_id, image_id, 1 AS was_sent FROM send_log
), arrivals AS (
    SELECT camera_id, image_id, count(*) AS copies FROM topic_messages
    WHERE camera_id IS NOT NULL AND image_id IS NOT NULL GROUP BY ALL
)
SELECT camera_id, count(was_sent) AS sent, count(was_sent + copies) AS delivered, count(*) - count(copies) AS lost,
       count(*) FILTER (copies > 1) AS duplicated, count(*) - count(was_sent) AS unexpected
FROM sends FULL JOIN arrivals USING (camera_id, image_id) GROUP BY ALL

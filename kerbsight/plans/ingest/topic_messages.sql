-- Every topic record with the fields of its message, which are null if it is corrupt.
WITH texts AS (
    SELECT *, try(decode(msg_value)) AS text FROM frame_log
), documents AS (
    SELECT *, CASE WHEN json_valid(text) THEN text::JSON END AS document FROM texts
), checked AS (
    SELECT *, NOT coalesce(
        json_type(document) = 'OBJECT'
        AND coalesce(json_type(document, '$.objects'), 'NULL') IN ('NULL', 'ARRAY')
        AND list_has_all(['NULL', 'OBJECT'], json_type(document, '$.objects[*]'))
        AND list_has_all(['NULL', 'BIGINT', 'UBIGINT'], json_type(document, '$.objects[*].class_id'))
        AND list_has_all(['NULL', 'ARRAY'], json_type(document, '$.objects[*].bbox'))
        AND list_has_all(['NULL', 'BIGINT', 'UBIGINT', 'DOUBLE'], json_type(document, '$.objects[*].bbox[*]')),
        false) AS corrupt
    FROM documents
), sound AS (
    SELECT *, CASE WHEN NOT corrupt THEN document END AS message FROM checked
)
SELECT topic_partition, log_offset, appended_at, corrupt,
       message ->> 'camera_id' AS camera_id, message ->> 'timestamp' AS time_text,
       message ->> 'image_id' AS image_id, message ->> 'image' AS image,
       from_json(message -> 'objects', '[{"class_id": "INTEGER", "bbox": ["FLOAT"]}]') AS objects
FROM sound

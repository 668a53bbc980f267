-- uses: topic_messages
-- Landed frames and sound topic messages under one key, with their time in microseconds and their validity.
WITH both_kinds AS (
    SELECT 'frame ' || frame_id AS frame_key, * FROM frames
    UNION ALL BY NAME
    SELECT 'record ' || topic_partition || ' ' || log_offset AS frame_key, * EXCLUDE (image, corrupt)
    FROM topic_messages WHERE NOT corrupt
), pieces AS (
    SELECT *,
           regexp_extract(time_text,
                          '^(\d{4}-\d\d-\d\dT(?:[01]\d|2[0-3]):\d\d:\d\d(?:\.\d{1,6})?)(?:Z|([+-])(\d\d):(\d\d))?$',
                          ['local', 'sign', 'hours', 'minutes']) AS piece,
           list_position(list_transform(objects, lambda o:
               o IS NULL
                   OR (len(o.bbox) > 0 AND (len(o.bbox) != 4 OR len(list_filter(o.bbox, lambda v: isfinite(v))) != 4))
           ), true) - 1 AS first_bad_idx
    FROM both_kinds
)
SELECT * EXCLUDE (piece),
       epoch_us(try_cast(piece.local AS TIMESTAMP)) - 60000000 * coalesce(
           try_cast(piece.sign || piece.hours AS BIGINT) * 60 + try_cast(piece.sign || piece.minutes AS BIGINT),
           0) AS micros,
       CASE WHEN first_bad_idx IS NOT NULL THEN 'ERROR' WHEN len(objects) > 0 THEN 'OK' ELSE 'EMPTY' END AS validity
FROM pieces

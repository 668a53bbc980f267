WITH routed AS (
    SELECT *, trim(split_part(try(decode(msg_key)), '_', 2)) AS piece,
           CASE WHEN regexp_full_match(piece, '[+-]?\d+')
               THEN ((piece::HUGEINT - 1) % 10 + 10) % 10 ELSE 0 END AS proper
    FROM frame_log
)
SELECT topic_partition, count(*) AS records, count(*) / (SELECT count(*) FROM frame_log) AS record_share,
       count(DISTINCT msg_key) AS cameras, coalesce(sum(octet_length(msg_value)), 0)::BIGINT AS value_bytes,
       count(*) FILTER (proper != topic_partition) AS misrouted
FROM routed GROUP BY topic_partition

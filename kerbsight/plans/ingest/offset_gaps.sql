SELECT topic_partition, log_offset + 1 AS first_missing, lead(log_offset) OVER log - 1 AS last_missing,
       lead(log_offset) OVER log - log_offset - 1 AS missing, make_timestamp(epoch_us(appended_at)) AS before_at,
       make_timestamp(epoch_us(lead(appended_at) OVER log)) AS after_at
FROM frame_log
WINDOW log AS (PARTITION BY topic_partition ORDER BY log_offset)
QUALIFY missing > 0

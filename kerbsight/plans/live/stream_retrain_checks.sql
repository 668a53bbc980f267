WITH RECURSIVE arrivals AS MATERIALIZED (
    SELECT make_timestamp(epoch_us(appended_at))::DATE AS date, count(*) AS records FROM frame_log GROUP BY ALL
), checks AS (
    SELECT date AS check_date, records AS day_records, records AS total_records, records AS new_records
    FROM arrivals WHERE date = (SELECT min(date) FROM arrivals)
    UNION ALL
    SELECT check_date + 1, coalesce(records, 0), total_records + coalesce(records, 0),
           if(new_records >= 1000, 0, new_records) + coalesce(records, 0)
    FROM checks LEFT JOIN arrivals ON date = check_date + 1 WHERE check_date < (SELECT max(date) FROM arrivals)
)
SELECT *, new_records >= 1000 AS should_train FROM checks

-- uses: timed_monitor_rows
WITH alerts AS (
    SELECT camera_id, min(event_time) AS alert_time FROM timed_monitor_rows
    WHERE traffic_status = 'JAMMED' GROUP BY camera_id, event_time::DATE
)
SELECT camera_id, alert_time, topic_partition, log_offset, event_time, traffic_status, density, alert_message,
       COLUMNS('^(count|speed)_')
FROM alerts JOIN timed_monitor_rows USING (camera_id)
WHERE event_time BETWEEN alert_time - INTERVAL 30 SECONDS AND alert_time + INTERVAL 30 SECONDS

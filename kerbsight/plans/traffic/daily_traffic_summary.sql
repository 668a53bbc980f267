-- uses: upsert_daily_totals, frame_occupancy
WITH tracked AS (
    SELECT first_time::DATE AS date, camera_id, count(*) AS tracks FROM track_speeds GROUP BY ALL
), jams AS (
    SELECT frame_time::DATE AS date, camera_id, epoch(date_trunc('second', frame_time)::TIME) AS second_of_day,
           hour(frame_time) AS hour_of_day,
           count(*) OVER (PARTITION BY camera_id, date_trunc('hour', frame_time)) AS in_hour
    FROM frame_occupancy WHERE congested
), congestion AS (
    SELECT date, camera_id, max(second_of_day) / 3600 AS peak_hour, count(*) / 3600 AS congestion_hours,
           first(hour_of_day ORDER BY in_hour DESC, hour_of_day)::INTEGER AS busiest_hour,
           count(DISTINCT second_of_day) AS congested_seconds
    FROM jams GROUP BY ALL
)
SELECT date, camera_id, total_vehicles_all_types, coalesce(tracks, 0) AS tracked_vehicles, avg_speed_day,
       peak_hour, congestion_hours, busiest_hour, congested_seconds
FROM upsert_daily_totals LEFT JOIN tracked USING (date, camera_id) LEFT JOIN congestion USING (date, camera_id)

-- uses: timed_ratings, frame_occupancy
WITH live AS (
    SELECT DISTINCT ON (camera_id, micros) camera_id, micros, density, traffic_status = 'JAMMED' AS jammed
    FROM timed_ratings ORDER BY frame_id
)
SELECT live.camera_id, count(*) - count(congested) AS unpaired, count(*) FILTER (jammed AND congested) AS both_jammed,
       count(*) FILTER (jammed > congested) AS live_only, count(*) FILTER (jammed < congested) AS batch_only,
       count(*) FILTER (NOT jammed AND NOT congested) AS neither,
       avg(abs(100 * density - density_pct)) AS mean_abs_diff_pct
FROM live LEFT JOIN frame_occupancy batch
    ON batch.camera_id = live.camera_id AND epoch_us(frame_time) = micros AND density_pct IS NOT NULL
GROUP BY ALL

-- uses: frame_ratings
SELECT make_timestamp(micros)::DATE AS date, camera_id, count(*) AS stored_rows,
       make_timestamp(min(micros)) AS first_time,
       make_timestamp(max(micros)) AS last_time, count(*) FILTER (traffic_status = 'JAMMED') AS jammed_rows,
       coalesce(sum(vehicles), 0)::BIGINT AS vehicles
FROM frame_ratings WHERE frame_id IS NOT NULL GROUP BY ALL

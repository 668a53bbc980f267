-- uses: track_steps
WITH RECURSIVE tracks AS MATERIALIZED (
    SELECT camera_id, batch_group, track_id, head.box_id AS id, head, tail
    FROM (FROM track_steps WHERE place = 1) head
    JOIN (FROM track_steps WHERE is_last) tail USING (camera_id, batch_group, track_id)
), candidates AS (
    SELECT a.id AS leader, b.id AS follower,
           greatest(least(a.tail.x2, b.head.x2) - greatest(a.tail.x1, b.head.x1), 0)
           * greatest(least(a.tail.y2, b.head.y2) - greatest(a.tail.y1, b.head.y1), 0) AS shared,
           shared / ((a.tail.x2 - a.tail.x1) * (a.tail.y2 - a.tail.y1)
                     + (b.head.x2 - b.head.x1) * (b.head.y2 - b.head.y1) - shared) AS overlap
    FROM tracks a JOIN tracks b ON a.camera_id = b.camera_id AND a.tail.class_id = b.head.class_id
        AND b.head.micros > a.tail.micros AND b.head.micros <= a.tail.micros + 2000000
), links AS MATERIALIZED (
    FROM candidates WHERE shared > 0 AND overlap >= 0.3
    QUALIFY row_number() OVER (PARTITION BY leader ORDER BY overlap DESC, follower) = 1
        AND row_number() OVER (PARTITION BY follower ORDER BY overlap DESC, leader) = 1
), chains AS (
    SELECT id, id AS vehicle_id, 1 AS chain_position FROM tracks WHERE id NOT IN (SELECT follower FROM links)
    UNION ALL
    SELECT follower, vehicle_id, chain_position + 1 FROM chains JOIN links ON leader = id
)
SELECT camera_id, batch_group, track_id, vehicle_id, chain_position,
       count(*) OVER (PARTITION BY vehicle_id)::INTEGER AS chain_tracks
FROM tracks JOIN chains USING (id)

-- Pending albums in batches of 20 consecutive seq values, ids joined with ',' in seq order.
WITH p AS ({pending_track_lookups})
SELECT CAST(seq // 20 AS BIGINT) AS batch, string_agg(album_id, ',' ORDER BY seq) AS ids, CAST(count(*) AS INTEGER) AS n
FROM p GROUP BY seq // 20

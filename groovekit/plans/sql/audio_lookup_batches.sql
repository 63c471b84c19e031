-- Pending songs in batches of 100 consecutive seq values, ids joined with ',' in seq order.
WITH p AS ({pending_audio_lookups})
SELECT CAST(seq // 100 AS BIGINT) AS batch, string_agg(song_id, ',' ORDER BY seq) AS ids, CAST(count(*) AS INTEGER) AS n
FROM p GROUP BY seq // 100

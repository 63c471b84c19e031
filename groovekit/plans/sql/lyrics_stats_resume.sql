-- Coverage of a stopped lyrics run (first row per album), then the albums it had not finished: the tracks kept from a
-- valid response, 0 where the only answer is "not found"; albums without an answer are left out.
WITH s AS (SELECT * FROM lyrics_stats_before QUALIFY row_number() OVER (PARTITION BY album_id ORDER BY stat_id) = 1),
la AS ({lyrics_albums}),
k AS (SELECT spotify_id AS album_id, count(*) AS n FROM ({lyrics_corpus}) GROUP BY spotify_id),
a AS (SELECT DISTINCT album_id FROM ({lyrics_payload_checks}) WHERE valid OR reason = 'not_found')
SELECT album_id, number_of_fetched_lyrics, false AS resumed FROM s
UNION ALL
SELECT a.album_id, CAST(coalesce(k.n, 0) AS INTEGER), true
FROM a LEFT JOIN k ON k.album_id = a.album_id
WHERE a.album_id IN (SELECT album_id FROM la) AND a.album_id NOT IN (SELECT album_id FROM s)

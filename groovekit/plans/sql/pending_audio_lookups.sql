-- Songs of the first listing per song_id without any landed audio record, ranked by that listing's ord from 0.
WITH tr AS ({ingest_album_tracks}),
au AS ({ingest_audio_features}),
s AS (SELECT song_id, min(ord) AS ord FROM tr WHERE song_id IS NOT NULL GROUP BY song_id),
p AS (SELECT * FROM s WHERE song_id NOT IN (SELECT song_id FROM au WHERE song_id IS NOT NULL))
SELECT song_id, CAST(row_number() OVER (ORDER BY ord) - 1 AS BIGINT) AS seq FROM p

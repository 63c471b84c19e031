-- The flat training set with the non-empty lyrics of each album, in track order and one newline apart.
WITH l AS (SELECT spotify_id, string_agg(lyrics, chr(10) ORDER BY track_pos) AS lyrics, count(*) AS n
           FROM ({lyrics_tracks}) WHERE lyrics <> '' GROUP BY spotify_id)
SELECT d.album_id, d.feature, l.lyrics, CAST(coalesce(l.n, 0) AS INTEGER) AS n_lyrics, d.rating
FROM ({dataset_flat}) d LEFT JOIN l ON l.spotify_id = d.album_id

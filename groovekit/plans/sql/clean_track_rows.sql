-- Clean tracks with the audio ord. First complete audio record per song, rounded half to even, repaired and range-checked, joined to the
-- first listing per song; albums with at least 4 such songs keep the 16 with the largest song numbers.
WITH tr AS ({ingest_album_tracks}),
l AS (SELECT * FROM tr QUALIFY row_number() OVER (PARTITION BY song_id ORDER BY ord) = 1),
a1 AS ({repaired_audio}),
a2 AS (SELECT * FROM a1
       WHERE danceability > 0 AND danceability < 1 AND energy BETWEEN 0 AND 1 AND acousticness BETWEEN 0 AND 1
         AND instrumentalness BETWEEN 0 AND 1 AND liveness BETWEEN 0 AND 1 AND valence BETWEEN 0 AND 1
         AND key BETWEEN 0 AND 11 AND loudness >= -35 AND loudness < 0 AND mode IN (0, 1)
         AND speechiness > 0 AND speechiness < 0.66 AND duration_ms >= 20000 AND time_signature BETWEEN 3 AND 7),
j AS (SELECT a2.*, l.album_id, l.song_name, l.song_number, l.song_artists_number
      FROM a2 JOIN l USING (song_id) WHERE l.album_id IS NOT NULL),
k AS (SELECT *, count(*) OVER (PARTITION BY album_id) AS n,
             row_number() OVER (PARTITION BY album_id ORDER BY song_number DESC NULLS LAST, ord) AS rn FROM j)
SELECT ord, song_id, danceability, energy, key, loudness, mode, speechiness, acousticness, instrumentalness,
       liveness, valence, tempo, duration_ms, time_signature, album_id, song_name, song_number, song_artists_number
FROM k WHERE n >= 4 AND rn <= 16

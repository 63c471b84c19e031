-- Scaled tracks of each album padded to 16 slots with the album's mean (not rounded again) of each column;
-- pad i has song_number n + i + 1; slots from 1 by (song_number, is_pad, ord within kind).
WITH r AS (SELECT *, row_number() OVER (PARTITION BY album_id ORDER BY song_number, ord) - 1 AS rix,
                  count(*) OVER (PARTITION BY album_id) AS n
           FROM ({scaled_tracks})),
m AS (SELECT DISTINCT r.album_id, avg(r.danceability) OVER (PARTITION BY r.album_id) AS danceability, avg(r.energy) OVER (PARTITION BY r.album_id) AS energy, avg(r.key) OVER (PARTITION BY r.album_id) AS key, avg(r.loudness) OVER (PARTITION BY r.album_id) AS loudness, avg(r.mode) OVER (PARTITION BY r.album_id) AS mode, avg(r.speechiness) OVER (PARTITION BY r.album_id) AS speechiness, avg(r.acousticness) OVER (PARTITION BY r.album_id) AS acousticness, avg(r.instrumentalness) OVER (PARTITION BY r.album_id) AS instrumentalness, avg(r.liveness) OVER (PARTITION BY r.album_id) AS liveness, avg(r.valence) OVER (PARTITION BY r.album_id) AS valence, avg(r.tempo) OVER (PARTITION BY r.album_id) AS tempo, avg(r.duration_ms) OVER (PARTITION BY r.album_id) AS duration_ms, avg(r.time_signature) OVER (PARTITION BY r.album_id) AS time_signature FROM r),
u AS (SELECT album_id, song_number, false AS is_pad, ord AS kord, danceability, energy, key, loudness, mode, speechiness, acousticness, instrumentalness, liveness, valence, tempo, duration_ms, time_signature FROM r
      UNION ALL
      SELECT r.album_id, CAST(r.n + i.i + 1 AS INTEGER), true, i.i, m.danceability, m.energy, m.key, m.loudness, m.mode, m.speechiness, m.acousticness, m.instrumentalness, m.liveness, m.valence, m.tempo, m.duration_ms, m.time_signature FROM r JOIN m ON m.album_id = r.album_id JOIN range(16) i(i) ON i.i < 16 - r.n AND r.rix = 0)
SELECT album_id, CAST(row_number() OVER (PARTITION BY album_id ORDER BY song_number, is_pad, kord) AS INTEGER) AS slot,
       song_number, is_pad, danceability, energy, key, loudness, mode, speechiness, acousticness, instrumentalness, liveness, valence, tempo, duration_ms, time_signature
FROM u

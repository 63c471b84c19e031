-- Scaled tracks of each album padded to 16 slots: with n real rows sorted by (song_number, ord), pad i copies
-- row i mod n with song_number n + i + 1; slots from 1 by (song_number, is_pad, ord within kind).
WITH r AS (SELECT *, row_number() OVER (PARTITION BY album_id ORDER BY song_number, ord) - 1 AS rix,
                  count(*) OVER (PARTITION BY album_id) AS n
           FROM ({scaled_tracks})),
u AS (SELECT album_id, song_number, false AS is_pad, ord AS kord, danceability, energy, key, loudness, mode, speechiness, acousticness, instrumentalness, liveness, valence, tempo, duration_ms, time_signature FROM r
      UNION ALL
      SELECT r.album_id, CAST(r.n + i.i + 1 AS INTEGER), true, i.i, r.danceability, r.energy, r.key, r.loudness, r.mode, r.speechiness, r.acousticness, r.instrumentalness, r.liveness, r.valence, r.tempo, r.duration_ms, r.time_signature FROM r JOIN range(16) i(i) ON i.i < 16 - r.n AND i.i % r.n = r.rix)
SELECT album_id, CAST(row_number() OVER (PARTITION BY album_id ORDER BY song_number, is_pad, kord) AS INTEGER) AS slot,
       song_number, is_pad, danceability, energy, key, loudness, mode, speechiness, acousticness, instrumentalness, liveness, valence, tempo, duration_ms, time_signature
FROM u

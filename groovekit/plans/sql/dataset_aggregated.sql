-- Aggregated layout per album over its 16 slots (pads included): means, then minimums, maximums and sample
-- standard deviations of song_number and the 13 scaled audio values; then decade and genre flags as doubles.
WITH s AS (SELECT album_id, [
         CAST(avg(song_number) AS DOUBLE), CAST(avg(danceability) AS DOUBLE), CAST(avg(energy) AS DOUBLE), CAST(avg(key) AS DOUBLE),
         CAST(avg(loudness) AS DOUBLE), CAST(avg(mode) AS DOUBLE), CAST(avg(speechiness) AS DOUBLE), CAST(avg(acousticness) AS DOUBLE),
         CAST(avg(instrumentalness) AS DOUBLE), CAST(avg(liveness) AS DOUBLE), CAST(avg(valence) AS DOUBLE), CAST(avg(tempo) AS DOUBLE),
         CAST(avg(duration_ms) AS DOUBLE), CAST(avg(time_signature) AS DOUBLE), CAST(min(song_number) AS DOUBLE), CAST(min(danceability) AS DOUBLE),
         CAST(min(energy) AS DOUBLE), CAST(min(key) AS DOUBLE), CAST(min(loudness) AS DOUBLE), CAST(min(mode) AS DOUBLE),
         CAST(min(speechiness) AS DOUBLE), CAST(min(acousticness) AS DOUBLE), CAST(min(instrumentalness) AS DOUBLE), CAST(min(liveness) AS DOUBLE),
         CAST(min(valence) AS DOUBLE), CAST(min(tempo) AS DOUBLE), CAST(min(duration_ms) AS DOUBLE), CAST(min(time_signature) AS DOUBLE),
         CAST(max(song_number) AS DOUBLE), CAST(max(danceability) AS DOUBLE), CAST(max(energy) AS DOUBLE), CAST(max(key) AS DOUBLE),
         CAST(max(loudness) AS DOUBLE), CAST(max(mode) AS DOUBLE), CAST(max(speechiness) AS DOUBLE), CAST(max(acousticness) AS DOUBLE),
         CAST(max(instrumentalness) AS DOUBLE), CAST(max(liveness) AS DOUBLE), CAST(max(valence) AS DOUBLE), CAST(max(tempo) AS DOUBLE),
         CAST(max(duration_ms) AS DOUBLE), CAST(max(time_signature) AS DOUBLE), CAST(stddev_samp(song_number) AS DOUBLE), CAST(stddev_samp(danceability) AS DOUBLE),
         CAST(stddev_samp(energy) AS DOUBLE), CAST(stddev_samp(key) AS DOUBLE), CAST(stddev_samp(loudness) AS DOUBLE), CAST(stddev_samp(mode) AS DOUBLE),
         CAST(stddev_samp(speechiness) AS DOUBLE), CAST(stddev_samp(acousticness) AS DOUBLE), CAST(stddev_samp(instrumentalness) AS DOUBLE), CAST(stddev_samp(liveness) AS DOUBLE),
         CAST(stddev_samp(valence) AS DOUBLE), CAST(stddev_samp(tempo) AS DOUBLE), CAST(stddev_samp(duration_ms) AS DOUBLE), CAST(stddev_samp(time_signature) AS DOUBLE)] AS stats
      FROM ({track_features}) GROUP BY album_id)
SELECT af.album_id, list_concat(s.stats, [af.decade], list_transform(af.genre_flags, lambda x: CAST(x AS DOUBLE)))
         AS feature, af.rating
FROM ({album_features}) af JOIN s ON s.album_id = af.album_id

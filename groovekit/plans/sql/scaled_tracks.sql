-- Clean tracks scaled to [0, 1] with fixed constants, each value rounded to 4 places half to even: key / 11;
-- loudness (10^(x/20) - m) / (1 - m) with m = 10^(-35/20); speechiness / 0.66; tempo (x - 45) / 175;
-- duration_ms (x - 20000) / 580000; time_signature 1 if 4 else 0; the others unchanged.
SELECT album_id, song_number, ord,
       round_even(CAST(danceability AS DOUBLE), 4) AS danceability,
       round_even(CAST(energy AS DOUBLE), 4) AS energy,
       round_even(CAST(CAST(key AS DOUBLE) / 11 AS DOUBLE), 4) AS key,
       round_even(CAST((power(10, loudness / 20) - power(10, -35 / 20)) / (1 - power(10, -35 / 20)) AS DOUBLE), 4) AS loudness,
       round_even(CAST(mode AS DOUBLE), 4) AS mode,
       round_even(CAST(speechiness / 0.66 AS DOUBLE), 4) AS speechiness,
       round_even(CAST(acousticness AS DOUBLE), 4) AS acousticness,
       round_even(CAST(instrumentalness AS DOUBLE), 4) AS instrumentalness,
       round_even(CAST(liveness AS DOUBLE), 4) AS liveness,
       round_even(CAST(valence AS DOUBLE), 4) AS valence,
       round_even(CAST((tempo - 45) / 175 AS DOUBLE), 4) AS tempo,
       round_even(CAST((duration_ms - 20000) / 580000 AS DOUBLE), 4) AS duration_ms,
       round_even(CAST(CASE WHEN time_signature = 4 THEN 1.0 ELSE 0.0 END AS DOUBLE), 4) AS time_signature
FROM ({clean_track_rows})

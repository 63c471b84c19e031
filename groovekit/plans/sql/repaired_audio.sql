-- First complete audio record per song (smallest ord), every double rounded to 4 places half to even;
-- tempo clamped to [45, 220], duration_ms capped at 600000, time signatures below 3 set to 4.
WITH au AS ({ingest_audio_features}),
a0 AS (SELECT * FROM au
       WHERE song_id IS NOT NULL AND danceability IS NOT NULL AND energy IS NOT NULL AND key IS NOT NULL
         AND loudness IS NOT NULL AND mode IS NOT NULL AND speechiness IS NOT NULL AND acousticness IS NOT NULL
         AND instrumentalness IS NOT NULL AND liveness IS NOT NULL AND valence IS NOT NULL AND tempo IS NOT NULL
         AND duration_ms IS NOT NULL AND time_signature IS NOT NULL
       QUALIFY row_number() OVER (PARTITION BY song_id ORDER BY ord) = 1)
SELECT ord, song_id, round_even(danceability, 4) AS danceability, round_even(energy, 4) AS energy, key,
              round_even(loudness, 4) AS loudness, mode, round_even(speechiness, 4) AS speechiness,
              round_even(acousticness, 4) AS acousticness, round_even(instrumentalness, 4) AS instrumentalness,
              round_even(liveness, 4) AS liveness, round_even(valence, 4) AS valence,
              least(greatest(round_even(tempo, 4), 45.0), 220.0) AS tempo, least(duration_ms, 600000) AS duration_ms,
              CASE WHEN time_signature < 3 THEN 4 ELSE time_signature END AS time_signature
       FROM a0

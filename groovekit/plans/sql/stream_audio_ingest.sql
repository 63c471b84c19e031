-- One row per song with its first landed audio record (smallest ord) and the response it came in.
SELECT song_id, CAST(ord // 16777216 AS BIGINT) AS response_id, danceability, energy, key, loudness, mode, speechiness, acousticness, instrumentalness, liveness, valence, tempo, duration_ms, time_signature
FROM ({ingest_audio_features})
QUALIFY row_number() OVER (PARTITION BY song_id ORDER BY ord) = 1

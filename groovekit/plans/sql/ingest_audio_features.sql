-- Non-null audio records of valid responses; ord = response_id * 2^24 + 0-based number of the record in its response.
WITH v AS (SELECT response_id, json_extract(body, '$.audio_features[*]') AS els
           FROM ({audio_payload_checks}) WHERE valid),
e AS (SELECT response_id, unnest(els) AS el, generate_subscripts(els, 1) - 1 AS pos FROM v)
SELECT CAST(response_id * 16777216 + row_number() OVER (PARTITION BY response_id ORDER BY pos) - 1 AS BIGINT) AS ord, el ->> '$.id' AS song_id,
       CAST(el -> '$.danceability' AS DOUBLE) AS danceability, CAST(el -> '$.energy' AS DOUBLE) AS energy,
       CAST(el -> '$.key' AS INTEGER) AS key, CAST(el -> '$.loudness' AS DOUBLE) AS loudness,
       CAST(el -> '$.mode' AS INTEGER) AS mode, CAST(el -> '$.speechiness' AS DOUBLE) AS speechiness,
       CAST(el -> '$.acousticness' AS DOUBLE) AS acousticness,
       CAST(el -> '$.instrumentalness' AS DOUBLE) AS instrumentalness,
       CAST(el -> '$.liveness' AS DOUBLE) AS liveness, CAST(el -> '$.valence' AS DOUBLE) AS valence,
       CAST(el -> '$.tempo' AS DOUBLE) AS tempo, CAST(el -> '$.duration_ms' AS BIGINT) AS duration_ms,
       CAST(el -> '$.time_signature' AS INTEGER) AS time_signature
FROM e WHERE json_type(el) <> 'NULL'

-- Track items of non-null albums of valid responses;
-- ord = response_id * 2^24 + 0-based number of the track in its response.
WITH v AS (SELECT response_id, json_extract(body, '$.albums[*]') AS els FROM ({track_payload_checks}) WHERE valid),
e AS (SELECT response_id, unnest(els) AS al, generate_subscripts(els, 1) - 1 AS apos FROM v),
i AS (SELECT response_id, apos, al ->> '$.id' AS album_id, json_extract(al, '$.tracks.items[*]') AS items
      FROM e WHERE json_type(al) <> 'NULL'),
t AS (SELECT response_id, apos, album_id, unnest(items) AS it, generate_subscripts(items, 1) - 1 AS tpos FROM i)
SELECT CAST(response_id * 16777216 + row_number() OVER (PARTITION BY response_id ORDER BY apos, tpos) - 1 AS BIGINT) AS ord, album_id, it ->> '$.id' AS song_id,
       it ->> '$.name' AS song_name, CAST(it -> '$.track_number' AS INTEGER) AS song_number,
       CAST(it -> '$.disc_number' AS INTEGER) AS disc_number,
       CAST(json_array_length(it, '$.artists') AS INTEGER) AS song_artists_number
FROM t

-- Lyrics responses with the checks of validate_lyrics_payloads and the body: status 200 (404 is 'not_found'),
-- a JSON body with a string id and a tracks array whose elements carry a string id and a song object with
-- string full_title and lyrics_state.
WITH p AS (SELECT response_id, album_id, status, body, coalesce(json_valid(body), false) AS parse_ok
           FROM lyrics_responses),
a AS (SELECT response_id, json_extract(body, '$.tracks[*]') AS els FROM p
      WHERE status = 200 AND parse_ok AND coalesce(json_type(body, '$.id') = 'VARCHAR', false)
        AND coalesce(json_type(body, '$.tracks') = 'ARRAY', false)),
k AS (SELECT response_id,
        bool_and(coalesce(json_type(t, '$.id') = 'VARCHAR', false)
                 AND coalesce(json_type(t, '$.song') = 'OBJECT', false)
                 AND coalesce(json_type(t, '$.song.full_title') = 'VARCHAR', false)
                 AND coalesce(json_type(t, '$.song.lyrics_state') = 'VARCHAR', false)) AS ok,
        count(*) AS n
      FROM (SELECT response_id, unnest(els) AS t FROM a) GROUP BY response_id),
c AS (SELECT p.*, a.response_id IS NOT NULL AND coalesce(k.ok, true) AS schema_ok, coalesce(k.n, 0) AS n
      FROM p LEFT JOIN a USING (response_id) LEFT JOIN k USING (response_id))
SELECT response_id, album_id, body, status = 200 AND parse_ok AND schema_ok AS valid,
       CASE WHEN status = 404 THEN 'not_found' WHEN status <> 200 THEN 'status' WHEN NOT parse_ok THEN 'parse'
            WHEN NOT schema_ok THEN 'schema' END AS reason,
       CASE WHEN status = 200 AND parse_ok AND schema_ok THEN CAST(n AS INTEGER) END AS n_tracks
FROM c

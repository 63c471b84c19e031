-- The first 10 items of each (album, artist) query's valid response with the largest response_id, positions
-- from 0; a response without items gives one row with null position and candidate fields.
WITH v AS (SELECT s.response_id, s.album, s.artist, c.body
           FROM search_responses s JOIN ({search_payload_checks}) c USING (response_id) WHERE c.valid),
l AS (SELECT album, artist, response_id, json_extract(body, '$.albums.items[*]')[1:10] AS items FROM v
      QUALIFY row_number() OVER (PARTITION BY album, artist ORDER BY response_id DESC) = 1),
i AS (SELECT album, artist, response_id, unnest(items) AS it, generate_subscripts(items, 1) - 1 AS pos
      FROM l WHERE len(items) > 0)
SELECT album, artist, response_id, CAST(pos AS INTEGER) AS pos, it ->> '$.id' AS candidate_id,
       it ->> '$.name' AS candidate_name, json_extract_string(it, '$.artists[*].name') AS candidate_artists
FROM i
UNION ALL
SELECT album, artist, response_id, NULL, NULL, NULL, NULL FROM l WHERE len(items) = 0

-- Per well-matched album: whether any lyrics response arrived, the corpus tracks kept from its latest valid
-- response (0 when none), and the status of its largest-response_id response.
WITH la AS ({lyrics_albums}),
k AS (SELECT spotify_id AS album_id, count(*) AS kept FROM ({lyrics_corpus}) GROUP BY spotify_id),
s AS (SELECT album_id, status FROM lyrics_responses
      QUALIFY row_number() OVER (PARTITION BY album_id ORDER BY response_id DESC) = 1)
SELECT la.album_id, s.album_id IS NOT NULL AS looked_up, CAST(coalesce(k.kept, 0) AS BIGINT) AS kept,
       CAST(s.status AS INTEGER) AS status
FROM la LEFT JOIN k ON k.album_id = la.album_id LEFT JOIN s ON s.album_id = la.album_id

-- One ledger row per clean chart album: its best hit (top score, earliest position), score 0 without hits,
-- and all match fields null when no valid response landed.
WITH cc AS ({clean_charts}),
sc AS ({search_candidates}),
cs AS ({candidate_scores}),
best AS (SELECT sc.album, sc.artist, sc.candidate_id, sc.candidate_name, sc.candidate_artists, cs.score
         FROM sc LEFT JOIN cs ON cs.album = sc.album AND cs.artist = sc.artist AND cs.pos = sc.pos
         QUALIFY row_number() OVER (PARTITION BY sc.album, sc.artist ORDER BY cs.score DESC NULLS LAST, sc.pos) = 1)
SELECT cc.album, cc.artist, b.candidate_id AS album_id, b.candidate_name AS spotify_album,
       array_to_string(b.candidate_artists, ' / ') AS spotify_artist,
       CASE WHEN b.album IS NOT NULL THEN CAST(coalesce(b.score, 0) AS INTEGER) END AS precision_match
FROM cc LEFT JOIN best b ON b.album = cc.album AND b.artist = cc.artist

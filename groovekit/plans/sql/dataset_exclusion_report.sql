-- Per scraped album, the first rule that keeps it out of the training set, or 'kept'.
WITH e AS (SELECT artist, album, bool_or(page <= 25) AS wanted,
             bool_or(page <= 25 AND artist <> '' AND album <> '' AND rym_rating IS NOT NULL AND coalesce(ratings, '') <> ''
               AND coalesce(genres, '') <> '' AND coalesce(try_strptime(release_date, ['%-d %B %Y', '%B %Y', '%Y'])
                 IS NOT NULL, false)) AS complete
           FROM chart_entries GROUP BY artist, album),
cc AS ({clean_charts}),
m AS (SELECT m.*, cc.date, cc.ord, coalesce(m.album_id, m.spotify_album, m.spotify_artist) IS NOT NULL
        AND m.album_id IS NOT NULL AND m.spotify_album IS NOT NULL AND m.spotify_artist IS NOT NULL AS matched
      FROM ({match_albums}) m JOIN cc ON cc.artist = m.artist AND cc.album = m.album),
p AS (SELECT *, row_number() OVER (PARTITION BY album_id, matched ORDER BY date, ord) AS nth FROM m),
tr AS (SELECT * FROM ({ingest_album_tracks}) QUALIFY row_number() OVER (PARTITION BY song_id ORDER BY ord) = 1),
ct AS ({clean_tracks})
SELECT e.artist, e.album,
       CASE WHEN NOT e.wanted THEN 'page' WHEN NOT e.complete THEN 'incomplete' WHEN p.artist IS NULL THEN 'votes'
            WHEN p.precision_match IS NULL THEN 'pending' WHEN NOT p.matched THEN 'no_hit' WHEN p.nth > 1 THEN 'duplicate'
            WHEN p.precision_match < 3 THEN 'weak_match'
            WHEN p.album_id NOT IN (SELECT album_id FROM tr WHERE album_id IS NOT NULL) THEN 'no_tracks'
            WHEN p.album_id NOT IN (SELECT album_id FROM ct) THEN 'few_clean_tracks' ELSE 'kept' END AS reason,
       p.album_id
FROM e LEFT JOIN p ON p.artist = e.artist AND p.album = e.album

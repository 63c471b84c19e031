-- How each (album, artist) changed from the early ledger to the resumed one.
WITH b AS ({early_match_albums}),
a AS ({resume_album_matching})
SELECT coalesce(a.album, b.album) AS album, coalesce(a.artist, b.artist) AS artist,
       CASE WHEN b.album IS NULL THEN 'new'
            WHEN a.album IS NULL THEN 'removed'
            WHEN b.precision_match IS NULL AND a.precision_match IS NOT NULL THEN 'filled'
            WHEN b.album_id IS NOT DISTINCT FROM a.album_id AND b.spotify_album IS NOT DISTINCT FROM a.spotify_album
             AND b.spotify_artist IS NOT DISTINCT FROM a.spotify_artist
             AND b.precision_match IS NOT DISTINCT FROM a.precision_match THEN 'unchanged'
            ELSE 'changed' END AS change,
       b.precision_match AS score_before, a.precision_match AS score_after
FROM b FULL JOIN a ON a.album = b.album AND a.artist = b.artist

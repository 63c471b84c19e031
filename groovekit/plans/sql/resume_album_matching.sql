-- The early ledger updated with all responses: rows settled early (score not null) keep their values, the
-- others take the full match; settled_before marks the rows settled early.
WITH e AS ({early_match_albums}),
f AS ({match_albums})
SELECT f.album, f.artist,
       CASE WHEN e.precision_match IS NOT NULL THEN e.album_id ELSE f.album_id END AS album_id,
       CASE WHEN e.precision_match IS NOT NULL THEN e.spotify_album ELSE f.spotify_album END AS spotify_album,
       CASE WHEN e.precision_match IS NOT NULL THEN e.spotify_artist ELSE f.spotify_artist END AS spotify_artist,
       CASE WHEN e.precision_match IS NOT NULL THEN e.precision_match ELSE f.precision_match END AS precision_match,
       e.precision_match IS NOT NULL AS settled_before
FROM f LEFT JOIN e ON e.album = f.album AND e.artist = f.artist

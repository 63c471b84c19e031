-- Lookup strings per well-matched album: the title without (...) groups when it ends in ')', trimmed; the
-- artist with ' / ' as ' & '.
SELECT album_id,
       CASE WHEN ends_with(spotify_album, ')') THEN trim(regexp_replace(spotify_album, '\([^()]*\)', '', 'g'))
            ELSE spotify_album END AS lookup_album,
       replace(spotify_artist, ' / ', ' & ') AS lookup_artist
FROM ({lyrics_albums})

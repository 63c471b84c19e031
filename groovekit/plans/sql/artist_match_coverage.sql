-- Per exact chart artist: chart albums, searched (score not null), strong (score 3 or more) and clean albums.
WITH m AS ({match_albums}),
ca AS (SELECT DISTINCT album, artist FROM ({clean_albums})),
j AS (SELECT m.artist, m.precision_match, ca.album IS NOT NULL AS is_clean
      FROM m LEFT JOIN ca ON ca.album = m.album AND ca.artist = m.artist)
SELECT artist, count(*) AS albums, count(precision_match) AS searched,
       count(*) FILTER (WHERE precision_match >= 3) AS strong, count(*) FILTER (WHERE is_clean) AS clean
FROM j GROUP BY artist

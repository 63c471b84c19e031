-- Chart albums per release decade and match score (null while pending), with the share of their decade.
WITH m AS ({match_albums}),
cc AS ({clean_charts}),
g AS (SELECT CAST(floor(year(cc.date) / 10) * 10 AS INTEGER) AS decade_start, m.precision_match AS score,
             count(*) AS albums
      FROM m JOIN cc ON cc.album = m.album AND cc.artist = m.artist GROUP BY ALL)
SELECT decade_start, score, albums, albums / sum(albums) OVER (PARTITION BY decade_start) AS share FROM g

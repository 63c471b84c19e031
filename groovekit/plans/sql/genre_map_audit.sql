-- Main-stage rules (the largest rule_id per genre) against the lower-case tags of the kept chart lines.
WITH m AS (SELECT genre, mapped FROM genre_rules WHERE stage = 'main'
           QUALIFY row_number() OVER (PARTITION BY genre ORDER BY rule_id DESC) = 1),
c AS ({clean_charts}),
l AS (SELECT DISTINCT e.entry_id, lower(trim(t.tag)) AS genre
      FROM chart_entries e JOIN c ON c.ord = e.entry_id, unnest(string_split(e.genres, ',')) t(tag)),
a AS (SELECT genre, count(*) AS albums FROM l WHERE genre <> '' GROUP BY genre)
SELECT coalesce(m.genre, a.genre) AS genre, m.mapped, coalesce(a.albums, 0) AS albums,
       CASE WHEN m.genre IS NULL THEN 'missing' WHEN a.genre IS NULL THEN 'unused' ELSE 'used' END AS status
FROM m FULL JOIN a ON a.genre = m.genre

-- Albums per raw tag (of the kept chart line) and per mapped genre.
WITH c AS ({clean_charts}),
raw AS (SELECT unnest(list_distinct(list_transform(string_split(e.genres, ','), lambda x: trim(x)))) AS genre
        FROM c JOIN chart_entries e ON e.entry_id = c.ord),
mapped AS (SELECT unnest(list_distinct(genres)) AS genre FROM c)
SELECT 'raw' AS kind, genre, count(*) AS albums FROM raw GROUP BY genre
UNION ALL
SELECT 'mapped', genre, count(*) FROM mapped GROUP BY genre

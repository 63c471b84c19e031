-- Tags without a main-stage rule beside the mapped genres of the same albums, by the Jaccard similarity of their albums.
WITH c AS ({clean_charts}),
t AS (SELECT DISTINCT c.ord, lower(trim(t.tag)) AS tag
      FROM chart_entries e JOIN c ON c.ord = e.entry_id, unnest(string_split(e.genres, ',')) t(tag)
      WHERE lower(trim(t.tag)) <> '' AND lower(trim(t.tag)) NOT IN (SELECT genre FROM genre_rules WHERE stage = 'main')),
g AS (SELECT DISTINCT ord, unnest(genres) AS genre FROM c),
k AS (SELECT * FROM g WHERE genre <> 'unknown'),
tn AS (SELECT tag, count(*) AS tag_albums FROM t GROUP BY tag),
gn AS (SELECT genre, count(*) AS genre_albums FROM k GROUP BY genre),
b AS (SELECT tag, genre, count(*) AS shared FROM t JOIN k USING (ord) GROUP BY tag, genre),
s AS (SELECT *, shared / (tag_albums + genre_albums - shared) AS similarity FROM b JOIN tn USING (tag) JOIN gn USING (genre))
SELECT tag, genre, tag_albums, genre_albums, shared, similarity,
       CAST(row_number() OVER (PARTITION BY tag ORDER BY similarity DESC, genre) AS INTEGER) AS rank
FROM s

-- Clean chart albums with their genres held by at least 5 albums.
WITH c AS ({clean_charts}),
e AS (SELECT artist, album, unnest(list_distinct(genres)) AS g FROM c),
f AS (SELECT g FROM e GROUP BY g HAVING count(*) >= 5)
SELECT artist, album, list_sort(list(e.g)) AS genres
FROM e JOIN f USING (g)
GROUP BY artist, album

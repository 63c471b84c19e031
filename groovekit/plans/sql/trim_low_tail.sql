-- Clean chart albums without the lowest floor(n / 1000) in rating order.
WITH c AS ({clean_charts}),
r AS (SELECT artist, album, rating, row_number() OVER (ORDER BY rating, ord) - 1 AS pos,
             count(*) OVER () AS n FROM c WHERE rating IS NOT NULL)
SELECT artist, album, rating FROM r WHERE pos >= n // 1000

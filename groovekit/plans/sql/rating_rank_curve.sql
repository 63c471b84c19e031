-- 0-based position of each clean chart album in ascending (rating, ord) order.
WITH c AS ({clean_charts})
SELECT artist, album, rating, row_number() OVER (ORDER BY rating, ord) - 1 AS pos FROM c WHERE rating IS NOT NULL

-- Per mapped genre: albums, mean rating and share in the top rating class.
WITH c AS ({clean_charts}), e AS (SELECT unnest(list_distinct(genres)) AS genre, rating FROM c)
SELECT genre, count(*) AS albums, avg(rating) AS mean_rating,
       count_if(rating >= 3.73 AND rating <= 5) / count(*) AS top_class_share
FROM e GROUP BY genre

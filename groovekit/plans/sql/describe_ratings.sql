-- Count, mean, sample deviation, min, quartiles (linear interpolation), max and IQR of clean chart ratings and votes.
WITH c AS ({clean_charts}),
v AS (SELECT 'rating' AS column_name, CAST(rating AS DOUBLE) AS x FROM c
      UNION ALL SELECT 'ratings_number', CAST(ratings_number AS DOUBLE) FROM c)
SELECT column_name, count(x) AS count, avg(x) AS mean, stddev_samp(x) AS std, min(x) AS min,
       quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.5) AS median, quantile_cont(x, 0.75) AS q3,
       max(x) AS max, quantile_cont(x, 0.75) - quantile_cont(x, 0.25) AS iqr
FROM v GROUP BY column_name

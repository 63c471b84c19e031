-- Linear-interpolated quantiles of clean chart ratings.
WITH c AS ({clean_charts}),
v AS (SELECT quantile_cont(rating, [0.05, 0.2, 0.4, 0.6, 0.95]) AS vals FROM c)
SELECT unnest([0.05::DOUBLE, 0.2, 0.4, 0.6, 0.95]) AS q, unnest(vals) AS value FROM v

-- Clean chart ratings in 100 equal-width bins between min and max; bins closed on the left, the last on both sides.
WITH c AS ({clean_charts}),
m AS (SELECT min(rating) AS lo, max(rating) AS hi, (max(rating) - min(rating)) / 100.0 AS w FROM c),
e AS (SELECT CAST(range AS INTEGER) AS bin, lo + CAST(range AS DOUBLE) * w AS lower,
             CASE WHEN range = 99 THEN hi ELSE lo + CAST(range + 1 AS DOUBLE) * w END AS upper, lo, hi
      FROM range(100), m)
SELECT e.bin, e.lower, e.upper, count(c.rating) AS count
FROM e LEFT JOIN c ON c.rating IS NOT NULL AND (
     (e.hi = e.lo AND e.bin = 0)
  OR (e.hi > e.lo AND c.rating >= e.lower AND (c.rating < e.upper OR (e.bin = 99 AND c.rating <= e.upper))))
GROUP BY e.bin, e.lower, e.upper

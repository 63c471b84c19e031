-- Trimmed ratings as given, scaled and as half stars, counted between the edges 0.25, 0.75, ... 5.25.
WITH v AS (SELECT 'rating' AS series, rating AS v FROM ({trim_low_tail})
           UNION ALL SELECT 'scaled', scaled FROM ({scaled_ratings})
           UNION ALL SELECT 'stars', stars FROM ({half_star_classes})),
b AS (SELECT s.series, CAST(i AS INTEGER) AS bin, CAST(0.25 + i * 0.5 AS DOUBLE) AS lower,
             CAST(0.75 + i * 0.5 AS DOUBLE) AS upper
      FROM (VALUES ('rating'), ('scaled'), ('stars')) s(series), range(10) r(i))
SELECT b.series, b.bin, b.lower, b.upper, count(v.v) AS count
FROM b LEFT JOIN v ON v.series = b.series AND v.v >= b.lower AND (v.v < b.upper OR b.bin = 9 AND v.v = b.upper)
GROUP BY ALL

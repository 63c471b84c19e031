-- Trimmed chart ratings min-max scaled to 0-5 (0 when all ratings are equal).
WITH t AS ({trim_low_tail}),
m AS (SELECT min(rating) AS lo, max(rating) AS hi FROM t)
SELECT artist, album, CASE WHEN hi = lo THEN 0.0 ELSE (rating - lo) / (hi - lo) * 5 END AS scaled FROM t, m

-- Scaled ratings to half-star classes; inner edges 1, 1.75, 2.25, 2.75, 3.15, 3.40, 3.75, 4, 4.3 (4.3 itself is 4.5).
WITH s AS ({scaled_ratings})
SELECT artist, album,
  CASE WHEN scaled < 1.0 THEN 0.5 WHEN scaled < 1.75 THEN 1.0 WHEN scaled < 2.25 THEN 1.5
       WHEN scaled < 2.75 THEN 2.0 WHEN scaled < CAST(3.15 AS DOUBLE) THEN 2.5 WHEN scaled < CAST(3.40 AS DOUBLE) THEN 3.0
       WHEN scaled < 3.75 THEN 3.5 WHEN scaled < 4.0 THEN 4.0 WHEN scaled <= CAST(4.3 AS DOUBLE) THEN 4.5
       WHEN scaled > CAST(4.3 AS DOUBLE) THEN 5.0 END AS stars
FROM s

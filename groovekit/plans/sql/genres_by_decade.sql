-- Albums per vocabulary genre and decade label (round(decade * 60) + 1960), zero counts included.
WITH af AS ({album_features}),
v AS ({genre_vocabulary}),
x AS (SELECT CAST(round(af.decade * 60) + 1960 AS INTEGER) AS decade_label, unnest(v.vocab) AS genre,
             unnest(af.genre_flags) AS flag
      FROM af, v)
SELECT genre, decade_label, CAST(sum(flag) AS BIGINT) AS albums FROM x GROUP BY genre, decade_label

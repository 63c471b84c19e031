-- Quartiles (linear interpolation), whiskers at the furthest values within 1.5 IQR of the quartiles, and
-- the count of values beyond the whiskers, per unscaled clean audio column.
WITH v AS (UNPIVOT (SELECT CAST(danceability AS DOUBLE) AS danceability, CAST(energy AS DOUBLE) AS energy, CAST(key AS DOUBLE) AS key, CAST(loudness AS DOUBLE) AS loudness, CAST(mode AS DOUBLE) AS mode, CAST(speechiness AS DOUBLE) AS speechiness, CAST(acousticness AS DOUBLE) AS acousticness, CAST(instrumentalness AS DOUBLE) AS instrumentalness, CAST(liveness AS DOUBLE) AS liveness, CAST(valence AS DOUBLE) AS valence, CAST(tempo AS DOUBLE) AS tempo, CAST(duration_ms AS DOUBLE) AS duration_ms, CAST(time_signature AS DOUBLE) AS time_signature FROM ({clean_tracks}))
           ON danceability, energy, key, loudness, mode, speechiness, acousticness, instrumentalness, liveness, valence, tempo, duration_ms, time_signature INTO NAME column_name VALUE x),
q AS (SELECT column_name, quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.5) AS median,
             quantile_cont(x, 0.75) AS q3 FROM v GROUP BY column_name)
SELECT q.column_name, q.q1, q.median, q.q3,
       min(v.x) FILTER (WHERE v.x >= q.q1 - 1.5 * (q.q3 - q.q1)) AS low_whisker,
       max(v.x) FILTER (WHERE v.x <= q.q3 + 1.5 * (q.q3 - q.q1)) AS high_whisker,
       count(*) FILTER (WHERE v.x < q.q1 - 1.5 * (q.q3 - q.q1) OR v.x > q.q3 + 1.5 * (q.q3 - q.q1)) AS outliers
FROM v JOIN q ON q.column_name = v.column_name
GROUP BY q.column_name, q.q1, q.median, q.q3

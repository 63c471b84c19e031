-- Per audio range test (and 'any' for failing at least one): records of the first complete, rounded and
-- repaired audio record per song, how many fail the test, and their share.
WITH a AS ({repaired_audio}),
f AS (SELECT NOT (danceability > 0 AND danceability < 1) AS danceability, NOT (energy BETWEEN 0 AND 1) AS energy,
             NOT (acousticness BETWEEN 0 AND 1) AS acousticness,
             NOT (instrumentalness BETWEEN 0 AND 1) AS instrumentalness, NOT (liveness BETWEEN 0 AND 1) AS liveness,
             NOT (valence BETWEEN 0 AND 1) AS valence, NOT (key BETWEEN 0 AND 11) AS key,
             NOT (loudness >= -35 AND loudness < 0) AS loudness, NOT (mode IN (0, 1)) AS mode,
             NOT (speechiness > 0 AND speechiness < 0.66) AS speechiness, NOT (duration_ms >= 20000) AS duration_ms,
             NOT (time_signature BETWEEN 3 AND 7) AS time_signature
      FROM a),
g AS (SELECT *, danceability OR energy OR acousticness OR instrumentalness OR liveness OR valence OR key
                OR loudness OR mode OR speechiness OR duration_ms OR time_signature AS "any" FROM f),
u AS (UNPIVOT g ON danceability, energy, acousticness, instrumentalness, liveness, valence, key, loudness, mode,
                   speechiness, duration_ms, time_signature, "any" INTO NAME rule VALUE fails),
n AS (SELECT count(*) AS records FROM a)
SELECT rule, n.records, count(*) FILTER (WHERE fails) AS failing,
       CASE WHEN n.records > 0 THEN count(*) FILTER (WHERE fails) / n.records END AS share
FROM u, n GROUP BY rule, n.records

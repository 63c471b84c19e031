-- The flat training set of all rows against that of the rows before 2023-07-01 (UTC). An album is changed if
-- its rating class, its decade, an audio value or its set of genres differs; the flags alone don't tell, since
-- the two sets can have other vocabularies.
WITH e AS (
  WITH chart_entries AS (SELECT * FROM chart_entries WHERE scraped_at < TIMESTAMPTZ '2023-07-01 00:00:00+00'),
  search_responses AS (SELECT * FROM search_responses WHERE requested_at < TIMESTAMPTZ '2023-07-01 00:00:00+00'),
  track_responses AS (SELECT * FROM track_responses WHERE requested_at < TIMESTAMPTZ '2023-07-01 00:00:00+00'),
  audio_responses AS (SELECT * FROM audio_responses WHERE requested_at < TIMESTAMPTZ '2023-07-01 00:00:00+00')
  SELECT d.*, r.genres FROM ({dataset_flat}) d JOIN ({album_chart_rows}) r ON r.album_id = d.album_id
),
f AS (SELECT d.*, r.genres FROM ({dataset_flat}) d JOIN ({album_chart_rows}) r ON r.album_id = d.album_id)
SELECT coalesce(f.album_id, e.album_id) AS album_id,
       CASE WHEN e.album_id IS NULL THEN 'new' WHEN f.album_id IS NULL THEN 'removed'
            WHEN e.rating IS DISTINCT FROM f.rating OR e.feature[:209] IS DISTINCT FROM f.feature[:209]
                 OR e.genres IS DISTINCT FROM f.genres THEN 'changed' ELSE 'unchanged' END AS change,
       f.feature, f.rating
FROM f FULL JOIN e ON e.album_id = f.album_id

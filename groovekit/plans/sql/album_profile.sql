-- Shares of clean albums by decade label, artist count ('/' and ',' in spotify_artist, plus one) and
-- listed-track bucket.
WITH j AS (SELECT ca.*, af.decade FROM ({clean_albums}) ca JOIN ({album_features}) af ON af.album_id = ca.album_id),
d AS (SELECT 'decade' AS dimension, CAST(CAST(round(decade * 60) + 1960 AS INTEGER) AS VARCHAR) AS bucket FROM j
      UNION ALL
      SELECT 'artists', CASE WHEN length(spotify_artist) - length(replace(replace(spotify_artist, '/', ''), ',', '')) >= 1
                             THEN '2+' ELSE '1' END FROM j
      UNION ALL
      SELECT 'tracks', CASE WHEN num_tracks = 0 THEN '0' WHEN num_tracks <= 3 THEN '1-3'
                            WHEN num_tracks <= 16 THEN CAST(num_tracks AS VARCHAR) ELSE '17+' END FROM j)
SELECT dimension, bucket, count(*) AS albums, count(*) / (SELECT count(*) FROM j) AS share FROM d
GROUP BY dimension, bucket

-- Mean scaled audio of real (not padded) tracks per rating class and column, with the albums of the class.
WITH j AS (SELECT af.rating, tf.* FROM ({track_features}) tf JOIN ({album_features}) af ON af.album_id = tf.album_id
           WHERE NOT tf.is_pad AND af.rating IS NOT NULL),
v AS (UNPIVOT (SELECT rating, album_id, danceability, energy, key, loudness, mode, speechiness, acousticness, instrumentalness, liveness, valence, tempo, duration_ms, time_signature FROM j) ON danceability, energy, key, loudness, mode, speechiness, acousticness, instrumentalness, liveness, valence, tempo, duration_ms, time_signature INTO NAME column_name VALUE x)
SELECT rating, column_name, avg(x) AS mean, count(DISTINCT album_id) AS albums FROM v GROUP BY rating, column_name

-- Flat layout per album: the 13 scaled audio values of slots 1 to 16 in order, decade, genre flags as doubles.
WITH j AS (SELECT tf.album_id, tf.slot, [tf.danceability, tf.energy, tf.key, tf.loudness, tf.mode, tf.speechiness, tf.acousticness, tf.instrumentalness, tf.liveness, tf.valence, tf.tempo, tf.duration_ms, tf.time_signature] AS a
           FROM ({track_features}) tf),
s AS (SELECT album_id, flatten(list(a ORDER BY slot)) AS audio FROM j GROUP BY album_id)
SELECT af.album_id, list_concat(s.audio, [af.decade],
                                list_transform(af.genre_flags, lambda x: CAST(x AS DOUBLE))) AS feature, af.rating
FROM ({album_features}) af JOIN s ON s.album_id = af.album_id

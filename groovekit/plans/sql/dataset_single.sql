-- Per-slot layout: each slot's 13 scaled audio values, decade and genre flags; albums without a class dropped.
SELECT af.album_id, tf.slot,
       list_concat([tf.danceability, tf.energy, tf.key, tf.loudness, tf.mode, tf.speechiness, tf.acousticness, tf.instrumentalness, tf.liveness, tf.valence, tf.tempo, tf.duration_ms, tf.time_signature], [af.decade],
                   list_transform(af.genre_flags, lambda x: CAST(x AS DOUBLE))) AS feature, af.rating
FROM ({album_features}) af JOIN ({track_features}) tf ON tf.album_id = af.album_id
WHERE af.rating IS NOT NULL

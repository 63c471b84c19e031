-- Per rating class: albums with a class, their clean tracks and the mean unscaled tempo of those tracks.
WITH af AS ({album_features}),
ct AS ({clean_tracks})
SELECT af.rating, count(DISTINCT af.album_id) AS albums, count(ct.song_id) AS tracks, avg(ct.tempo) AS mean_tempo
FROM af LEFT JOIN ct ON ct.album_id = af.album_id
WHERE af.rating IS NOT NULL GROUP BY af.rating

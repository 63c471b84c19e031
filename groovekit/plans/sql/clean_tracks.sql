-- Clean tracks (the audio ord left out).
SELECT song_id, danceability, energy, key, loudness, mode, speechiness, acousticness, instrumentalness, liveness,
       valence, tempo, duration_ms, time_signature, album_id, song_name, song_number, song_artists_number
FROM ({clean_track_rows})

-- Kept lyric tracks of well-matched albums, cleaned of footers.
SELECT spotify_id, genius_id, song_id, song_name, song_number, lyrics, lyrics_state, language FROM ({lyrics_tracks})

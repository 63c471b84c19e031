-- Kept lyric tracks per (language, lyrics_state): tracks, albums, empty cleaned lyrics and code points.
SELECT language, lyrics_state, count(*) AS tracks, count(DISTINCT spotify_id) AS albums,
       count(*) FILTER (WHERE lyrics = '') AS empty, coalesce(sum(length(lyrics)), 0) AS chars
FROM ({lyrics_corpus})
GROUP BY language, lyrics_state

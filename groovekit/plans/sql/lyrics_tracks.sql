-- Kept lyric tracks, with their 0-based position, of the latest valid lyrics response of each well-matched album: lyrics non-empty or state
-- 'complete'; a null or 0 number becomes the 0-based position; footers stripped from the end in order (a final
-- 'Embed', final digits, a final 'You might also like'); a null or empty language becomes 'unknown'.
WITH la AS ({lyrics_albums}),
l AS (SELECT album_id, body FROM ({lyrics_payload_checks}) WHERE valid AND album_id IN (SELECT album_id FROM la)
      QUALIFY row_number() OVER (PARTITION BY album_id ORDER BY response_id DESC) = 1),
t AS (SELECT album_id, body ->> '$.id' AS genius_id, unnest(json_extract(body, '$.tracks[*]')) AS t,
             generate_subscripts(json_extract(body, '$.tracks[*]'), 1) - 1 AS p FROM l),
f AS (SELECT album_id, genius_id, p, t ->> '$.id' AS song_id, t ->> '$.song.full_title' AS song_name,
             CASE WHEN json_type(t, '$.number') IN ('BIGINT', 'UBIGINT') THEN CAST(t -> '$.number' AS INTEGER) END
               AS number,
             t ->> '$.song.lyrics' AS lyrics, t ->> '$.song.lyrics_state' AS lyrics_state,
             t ->> '$.song.language' AS language
      FROM t)
SELECT album_id AS spotify_id, p AS track_pos, genius_id, song_id, song_name,
       CAST(CASE WHEN number IS NULL OR number = 0 THEN p ELSE number END AS VARCHAR) AS song_number,
       regexp_replace(regexp_replace(regexp_replace(coalesce(lyrics, ''), 'Embed$', ''), '[\p{Nd}²³¹]+$', ''),
                      'You might also like$', '') AS lyrics,
       lyrics_state,
       CASE WHEN language IS NULL OR language = '' THEN 'unknown' ELSE language END AS language
FROM f
WHERE (lyrics IS NOT NULL AND lyrics <> '') OR lyrics_state = 'complete'

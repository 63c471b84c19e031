-- Share of clean chart names written only in ASCII.
WITH c AS ({clean_charts})
SELECT 'artist' AS column_name, count(*) AS rows, count_if(artist IS NULL OR regexp_full_match(artist, '[\x00-\x7F]*')) AS ascii,
       count_if(artist IS NULL OR regexp_full_match(artist, '[\x00-\x7F]*')) / count(*) AS share FROM c
UNION ALL
SELECT 'album', count(*), count_if(album IS NULL OR regexp_full_match(album, '[\x00-\x7F]*')),
       count_if(album IS NULL OR regexp_full_match(album, '[\x00-\x7F]*')) / count(*) FROM c

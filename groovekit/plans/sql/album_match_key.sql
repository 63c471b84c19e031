-- Album key of every distinct chart title.
WITH texts AS (SELECT DISTINCT album AS s FROM chart_entries WHERE album IS NOT NULL),
keys AS ({album_key_of})
SELECT s AS album, k AS album_key FROM keys

-- Alias and artist key of every distinct chart credit.
WITH texts AS (SELECT DISTINCT artist AS s FROM chart_entries WHERE artist IS NOT NULL),
keys AS ({artist_key_of})
SELECT s AS artist, alias AS artist_alias, k AS artist_key FROM keys

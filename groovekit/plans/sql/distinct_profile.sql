-- Exact distinct non-null values per raw chart column.
WITH p AS ({profile_charts})
SELECT 'artist' AS column_name, count(DISTINCT artist) AS distinct_values FROM p
UNION ALL SELECT 'album', count(DISTINCT album) FROM p
UNION ALL SELECT 'date', count(DISTINCT date) FROM p
UNION ALL SELECT 'rating', count(DISTINCT rating) FROM p
UNION ALL SELECT 'ratings_number', count(DISTINCT ratings_number) FROM p
UNION ALL SELECT 'genres', count(DISTINCT genres) FROM p

-- Raw charts of every year and language, pages 1-25 (input of the profiling reports).
SELECT entry_id AS ord, chart_year, artist, album, release_date AS date, rym_rating AS rating,
       ratings AS ratings_number, genres
FROM chart_entries
WHERE page BETWEEN 1 AND 25

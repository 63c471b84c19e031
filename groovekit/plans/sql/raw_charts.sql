-- Raw charts: 1980-1990, language 'en', pages 1-25, ranked in chart order.
SELECT entry_id AS ord, chart_year, artist, album, release_date AS date, rym_rating AS rating,
       ratings AS ratings_number, genres,
       row_number() OVER (ORDER BY chart_year, entry_id) AS rank
FROM chart_entries
WHERE chart_year BETWEEN 1980 AND 1990 AND language = 'en' AND page BETWEEN 1 AND 25

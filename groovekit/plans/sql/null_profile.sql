-- Missing (null or empty) and filled values per raw chart column.
WITH p AS ({profile_charts})
SELECT column_name, missing, n - missing AS filled FROM (
  SELECT 'artist' AS column_name, count_if(artist IS NULL OR artist = '') AS missing, count(*) AS n FROM p
  UNION ALL SELECT 'album', count_if(album IS NULL OR album = ''), count(*) FROM p
  UNION ALL SELECT 'date', count_if(date IS NULL OR date = ''), count(*) FROM p
  UNION ALL SELECT 'rating', count_if(rating IS NULL), count(*) FROM p
  UNION ALL SELECT 'ratings_number', count_if(ratings_number IS NULL OR ratings_number = ''), count(*) FROM p
  UNION ALL SELECT 'genres', count_if(genres IS NULL OR genres = ''), count(*) FROM p)

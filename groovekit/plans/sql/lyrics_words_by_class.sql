-- Albums of each rating class per word of their lyrics, and their share of the albums with words in that language.
WITH f AS (SELECT album_id, rating FROM ({album_features}) WHERE rating IS NOT NULL),
w AS (SELECT l.language, f.rating, f.album_id,
             unnest(regexp_extract_all(l.lyrics, '[\pL\pM]+(?:[''’][\pL\pM]+)*')) AS word
      FROM ({lyrics_corpus}) l JOIN f ON f.album_id = l.spotify_id),
n AS (SELECT language, rating, count(DISTINCT album_id) AS n FROM w GROUP BY language, rating),
c AS (SELECT language, replace(lower(word), '’', '''') AS word, rating, count(DISTINCT album_id) AS albums
      FROM w GROUP BY ALL)
SELECT c.language, c.word, c.rating, c.albums, c.albums / n.n AS share
FROM c JOIN n ON n.language = c.language AND n.rating = c.rating

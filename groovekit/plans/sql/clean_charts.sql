-- Clean charts: one row per exact (artist, album) with parsed date, votes and main-stage genres.
WITH base AS (
  SELECT entry_id, artist, album, release_date, rym_rating, ratings, genres,
         regexp_extract(release_date, '^(?:(?:([0-9]{1,2}) )?(January|February|March|April|May|June|July|August|September|October|November|December) )?([0-9]{4})$', 1) AS d,
         regexp_extract(release_date, '^(?:(?:([0-9]{1,2}) )?(January|February|March|April|May|June|July|August|September|October|November|December) )?([0-9]{4})$', 2) AS m,
         regexp_extract(release_date, '^(?:(?:([0-9]{1,2}) )?(January|February|March|April|May|June|July|August|September|October|November|December) )?([0-9]{4})$', 3) AS y
  FROM chart_entries
  WHERE page <= 25
    AND artist IS NOT NULL AND artist <> '' AND album IS NOT NULL AND album <> ''
    AND release_date IS NOT NULL AND release_date <> '' AND rym_rating IS NOT NULL
    AND ratings IS NOT NULL AND ratings <> '' AND genres IS NOT NULL AND genres <> ''
), dated AS (
  SELECT *, try_cast(y || '-' || lpad(CAST(CASE WHEN m = '' THEN 1 ELSE list_position(
              ['January','February','March','April','May','June','July','August','September','October',
               'November','December'], m) END AS VARCHAR), 2, '0')
            || '-' || lpad(CASE WHEN d = '' THEN '1' ELSE CAST(CAST(d AS INTEGER) AS VARCHAR) END, 2, '0') AS DATE) AS date
  FROM base WHERE y <> ''
), last AS (
  SELECT * FROM dated WHERE date IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY artist, album ORDER BY entry_id DESC) = 1
), voted AS (
  SELECT *, CAST(replace(ratings, ',', '') AS BIGINT) AS ratings_number FROM last
  WHERE regexp_full_match(replace(ratings, ',', ''), '[0-9]{1,18}')
), tags AS (
  SELECT entry_id, unnest(string_split(genres, ',')) AS tag FROM voted WHERE CAST(replace(ratings, ',', '') AS BIGINT) >= 50
), mapped AS (
  SELECT t.entry_id, unnest(coalesce(r.mapped, ['unknown'])) AS g
  FROM tags t LEFT JOIN genre_rules r ON r.stage = 'main' AND r.genre = lower(trim(t.tag))
), lists AS (
  SELECT entry_id, list_sort(list_distinct(list(g))) AS gl FROM mapped GROUP BY entry_id
)
SELECT v.artist, v.album, v.entry_id AS ord, v.date, v.rym_rating AS rating, v.ratings_number,
       CASE WHEN len(l.gl) > 1 THEN list_filter(l.gl, lambda x: x <> 'unknown') ELSE l.gl END AS genres
FROM voted v JOIN lists l USING (entry_id)
WHERE v.ratings_number >= 50

-- Every distinct trimmed raw tag through the before (exact tag, else lower-cased), main and after rule stages.
WITH tags AS (
  SELECT DISTINCT tag FROM (
    SELECT trim(unnest(string_split(genres, ','))) AS tag FROM chart_entries WHERE genres IS NOT NULL
  ) WHERE tag <> ''
), s1 AS (
  SELECT t.tag, unnest(coalesce(r.mapped, [lower(t.tag)])) AS g
  FROM tags t LEFT JOIN genre_rules r ON r.stage = 'before' AND r.genre = t.tag
), s2 AS (
  SELECT s1.tag, unnest(coalesce(r.mapped, ['unknown'])) AS g
  FROM s1 LEFT JOIN genre_rules r ON r.stage = 'main' AND r.genre = s1.g
), s3 AS (
  SELECT s2.tag, unnest(coalesce(r.mapped, ['unknown'])) AS g
  FROM s2 LEFT JOIN genre_rules r ON r.stage = 'after' AND r.genre = s2.g
), lists AS (SELECT tag, list_sort(list_distinct(list(g))) AS gl FROM s3 GROUP BY tag)
SELECT tag, CASE WHEN len(gl) > 1 THEN list_filter(gl, lambda x: x <> 'unknown') ELSE gl END AS mapped FROM lists

-- Matched chart albums per score, by the order of the chart year and the catalogue year of their best hit.
WITH cc AS ({clean_charts}),
sc AS ({search_candidates}),
cs AS ({candidate_scores}),
best AS (SELECT sc.album, sc.artist, sc.response_id, sc.pos, cs.score
         FROM sc JOIN cs ON cs.album = sc.album AND cs.artist = sc.artist AND cs.pos = sc.pos
         QUALIFY row_number() OVER (PARTITION BY sc.album, sc.artist ORDER BY cs.score DESC, sc.pos) = 1),
y AS (SELECT b.score, year(cc.date) AS chart_year,
             TRY_CAST(regexp_extract(json_extract_string(s.body, '$.albums.items[' || b.pos || '].release_date'),
                                     '^[0-9]{4}') AS INTEGER) AS catalogue_year
      FROM cc JOIN best b ON b.album = cc.album AND b.artist = cc.artist
      JOIN search_responses s ON s.response_id = b.response_id)
SELECT CAST(score AS INTEGER) AS precision_match, count(*) AS albums,
       count(*) FILTER (catalogue_year = chart_year) AS same_year,
       count(*) FILTER (catalogue_year > chart_year) AS later,
       count(*) FILTER (catalogue_year < chart_year) AS earlier,
       count(*) FILTER (catalogue_year IS NULL) AS undated
FROM y GROUP BY score

-- Runs of one rating class among the scrapes of each album, in order of scrape time.
WITH s AS (SELECT artist, album, scraped_at,
                  CASE WHEN rym_rating < 2.77::DOUBLE THEN 0 WHEN rym_rating < 3.17::DOUBLE THEN 1
                       WHEN rym_rating < 3.35::DOUBLE THEN 2 WHEN rym_rating < 3.52::DOUBLE THEN 3
                       WHEN rym_rating < 3.73::DOUBLE THEN 4 ELSE 5 END AS rating
           FROM chart_entries WHERE page <= 25 AND rym_rating BETWEEN 0 AND 5
           QUALIFY row_number() OVER (PARTITION BY artist, album, scraped_at ORDER BY entry_id DESC) = 1),
r AS (SELECT *, row_number() OVER (PARTITION BY artist, album ORDER BY scraped_at)
                - row_number() OVER (PARTITION BY artist, album, rating ORDER BY scraped_at) AS run FROM s),
p AS (SELECT artist, album, rating, min(scraped_at) AS valid_from, count(*) AS scrapes
      FROM r GROUP BY artist, album, rating, run)
SELECT artist, album, valid_from, lead(valid_from) OVER (PARTITION BY artist, album ORDER BY valid_from) AS valid_to,
       rating, scrapes
FROM p

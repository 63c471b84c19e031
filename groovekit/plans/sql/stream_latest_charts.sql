-- Per exact (artist, album) among lines of the first 25 pages: the line with the largest entry_id, and the
-- number of lines, repeated lines included.
SELECT artist, album, entry_id, scraped_at, rym_rating, ratings,
       count(*) OVER (PARTITION BY artist, album) AS lines
FROM chart_entries WHERE page <= 25
QUALIFY row_number() OVER (PARTITION BY artist, album ORDER BY entry_id DESC) = 1

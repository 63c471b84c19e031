-- Done (score not null) and pending ledger rows of the early snapshot and of the resumed one.
SELECT 'first' AS snapshot, count(precision_match) AS done, count(*) - count(precision_match) AS pending
FROM ({early_match_albums})
UNION ALL
SELECT 'updated', count(precision_match), count(*) - count(precision_match) FROM ({resume_album_matching})

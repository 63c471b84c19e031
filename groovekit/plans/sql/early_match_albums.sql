-- The match ledger built only from search responses requested before 2023-07-01 (UTC).
SELECT * FROM (
  WITH search_responses AS (
    SELECT * FROM search_responses WHERE requested_at < TIMESTAMPTZ '2023-07-01 00:00:00+00'
  )
  SELECT * FROM ({match_albums})
)

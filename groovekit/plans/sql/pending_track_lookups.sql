-- Catalogue albums matched at score 2 or more without an album in any valid track response, ranked from 0 by
-- the earliest chart (date, ord) among their ledger rows.
WITH m AS ({match_albums}),
cc AS ({clean_charts}),
tc AS ({track_payload_checks}),
done AS (SELECT DISTINCT unnest(json_extract_string(body, '$.albums[*].id')) AS album_id FROM tc WHERE valid),
a AS (SELECT m.album_id, cc.date, cc.ord FROM m JOIN cc ON cc.album = m.album AND cc.artist = m.artist
      WHERE m.precision_match >= 2 AND m.album_id IS NOT NULL
      QUALIFY row_number() OVER (PARTITION BY m.album_id ORDER BY cc.date, cc.ord) = 1),
p AS (SELECT * FROM a WHERE album_id NOT IN (SELECT album_id FROM done WHERE album_id IS NOT NULL))
SELECT album_id, CAST(row_number() OVER (ORDER BY date, ord) - 1 AS BIGINT) AS seq FROM p

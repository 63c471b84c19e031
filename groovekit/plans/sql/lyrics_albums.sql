-- Ledger rows matched at score 3 or more, the first per album_id in chart (date, ord) order.
WITH m AS ({match_albums}),
cc AS ({clean_charts})
SELECT m.* FROM m JOIN cc ON cc.album = m.album AND cc.artist = m.artist WHERE m.precision_match >= 3
QUALIFY row_number() OVER (PARTITION BY m.album_id ORDER BY cc.date, cc.ord) = 1

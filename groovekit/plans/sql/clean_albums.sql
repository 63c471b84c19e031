-- First complete ledger row per album_id in chart (date, ord) order, matched at score 3 or more, with its
-- listed tracks (first listing per song) and clean tracks counted; albums missing from either count drop out.
WITH m AS ({match_albums}),
cc AS ({clean_charts}),
ct AS ({clean_tracks}),
tr AS ({ingest_album_tracks}),
r AS (SELECT m.*, cc.date, cc.ord FROM m JOIN cc ON cc.album = m.album AND cc.artist = m.artist
      WHERE m.album_id IS NOT NULL AND m.spotify_album IS NOT NULL AND m.spotify_artist IS NOT NULL
        AND m.precision_match IS NOT NULL),
f AS (SELECT * FROM r QUALIFY row_number() OVER (PARTITION BY album_id ORDER BY date, ord) = 1),
nt AS (SELECT album_id, count(*) AS num_tracks
       FROM (SELECT * FROM tr QUALIFY row_number() OVER (PARTITION BY song_id ORDER BY ord) = 1) GROUP BY album_id),
nf AS (SELECT album_id, count(*) AS num_features FROM ct GROUP BY album_id)
SELECT f.album_id, f.album, f.artist, f.spotify_album, f.spotify_artist, f.precision_match, nt.num_tracks,
       nf.num_features
FROM f JOIN nt ON nt.album_id = f.album_id JOIN nf ON nf.album_id = f.album_id
WHERE f.precision_match >= 3

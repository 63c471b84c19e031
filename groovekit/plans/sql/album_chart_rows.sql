-- Clean albums with the rating, date and genres of their chart row (exact artist and album).
WITH ca AS ({clean_albums}),
cc AS ({clean_charts})
SELECT ca.album_id, cc.rating, cc.date, cc.genres FROM ca JOIN cc ON cc.album = ca.album AND cc.artist = ca.artist

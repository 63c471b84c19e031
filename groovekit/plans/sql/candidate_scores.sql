-- Flags and 0-4 score of every search hit: some candidate artist key equal to / containing or contained in
-- the query artist key, album keys equal, one album key containing the other.
WITH h AS (SELECT * FROM ({search_candidates}) WHERE pos IS NOT NULL),
ca AS (SELECT album, artist, pos, unnest(candidate_artists) AS cname FROM h),
texts AS (SELECT album AS s FROM h UNION SELECT artist FROM h UNION SELECT candidate_name FROM h
          UNION SELECT cname FROM ca),
ak AS ({album_key_of}),
rk AS ({artist_key_of}),
af AS (SELECT ca.album, ca.artist, ca.pos, bool_or(coalesce(r.k = q.k, false)) AS artist_equal,
              bool_or(coalesce(contains(r.k, q.k) OR contains(q.k, r.k), false)) AS artist_contains
       FROM ca JOIN rk q ON q.s = ca.artist LEFT JOIN rk r ON r.s = ca.cname
       GROUP BY ca.album, ca.artist, ca.pos),
f AS (SELECT h.album, h.artist, h.pos, coalesce(af.artist_equal, false) AS artist_equal,
             coalesce(af.artist_contains, false) AS artist_contains,
             coalesce(c.k = q.k, false) AS album_equal,
             coalesce(contains(c.k, q.k) OR contains(q.k, c.k), false) AS album_contains
      FROM h JOIN ak q ON q.s = h.album LEFT JOIN ak c ON c.s = h.candidate_name
      LEFT JOIN af ON af.album = h.album AND af.artist = h.artist AND af.pos = h.pos)
SELECT *, CAST(artist_equal AS INTEGER) + CAST(artist_contains AS INTEGER) + CAST(album_equal AS INTEGER)
          + CAST(album_contains AS INTEGER) AS score
FROM f

-- A fixed rule over the test albums: the true class when the album id ends in a digit, else the next class
-- (mod 6).
SELECT album_id, rating,
       CASE WHEN regexp_full_match(right(album_id, 1), '[0-9]') THEN rating ELSE (rating + 1) % 6 END AS predicted
FROM ({aggregated_test_side})

-- Class 3 or 4 per test album: 3 when the first 32 bits of md5('guess42:' || album_id), as a fraction of
-- 2^32, fall below one half.
SELECT album_id, rating,
       CASE WHEN CAST(('0x' || substr(md5('guess42:' || album_id), 1, 8)) AS BIGINT) / 4294967296.0 < 0.5
            THEN 3 ELSE 4 END AS predicted
FROM ({aggregated_test_side})

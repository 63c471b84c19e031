-- Sides of the flat training set's albums: 'test' when the first 32 bits of md5('42:' || album_id), as a
-- fraction of 2^32, fall below 0.2; else 'train'.
SELECT album_id,
       CASE WHEN CAST(('0x' || substr(md5('42:' || album_id), 1, 8)) AS BIGINT) / 4294967296.0 < 0.2
            THEN 'test' ELSE 'train' END AS side
FROM ({dataset_flat})

-- Albums of the aggregated layout with a class, on the test side of the seed-42 split.
SELECT album_id, rating FROM ({dataset_aggregated})
WHERE rating IS NOT NULL
  AND CAST(('0x' || substr(md5('42:' || album_id), 1, 8)) AS BIGINT) / 4294967296.0 < 0.2

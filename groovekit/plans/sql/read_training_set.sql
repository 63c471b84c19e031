-- Shape of each training layout: rows, feature width (the names count equals it), distinct non-null classes.
SELECT 'flatten' AS layout, count(*) AS rows, CAST(max(len(feature)) AS INTEGER) AS width,
       CAST(max(len(feature)) AS INTEGER) AS names, CAST(count(DISTINCT rating) AS INTEGER) AS classes
FROM ({dataset_flat})
UNION ALL
SELECT 'agg_flatten', count(*), CAST(max(len(feature)) AS INTEGER), CAST(max(len(feature)) AS INTEGER),
       CAST(count(DISTINCT rating) AS INTEGER)
FROM ({dataset_aggregated})
UNION ALL
SELECT 'single', count(*), CAST(max(len(feature)) AS INTEGER), CAST(max(len(feature)) AS INTEGER),
       CAST(count(DISTINCT rating) AS INTEGER)
FROM ({dataset_single})

-- The rule's test predictions counted by (actual, predicted) over all 36 class pairs.
WITH p AS ({rule_predictions}),
g AS (SELECT CAST(a.range AS INTEGER) AS actual, CAST(b.range AS INTEGER) AS predicted FROM range(6) a, range(6) b)
SELECT g.actual, g.predicted, count(p.album_id) AS count
FROM g LEFT JOIN p ON p.rating = g.actual AND p.predicted = g.predicted
GROUP BY g.actual, g.predicted

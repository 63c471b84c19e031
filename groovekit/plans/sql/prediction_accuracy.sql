-- Predictions, correct ones and their share over the rule's test predictions.
SELECT count(*) AS n, count(*) FILTER (WHERE predicted = rating) AS correct,
       CASE WHEN count(*) > 0 THEN count(*) FILTER (WHERE predicted = rating) / count(*) END AS accuracy
FROM ({rule_predictions})

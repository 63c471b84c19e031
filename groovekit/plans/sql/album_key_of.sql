-- Album key of every string s of the CTE texts: drop innermost (...) groups in one pass, drop a [ ... ] span
-- without a parenthesis inside, trim, fold Latin letters, lower-case, delete spaces and '&', then 'the',
-- then 'and', then punctuation ('/' and '+' stay).
WITH k1 AS (
  SELECT s, trim(regexp_replace(trim(regexp_replace(s, '\([^()]*\)', '', 'g')), '\[[^()]*\]', '', 'g')) AS x
  FROM texts
), k2 AS (SELECT s, lower({latin_fold}) AS x FROM k1)
SELECT s, translate(replace(replace(translate(x, ' &', ''), 'the', ''), 'and', ''), ',-~;"''><`!()[]{}.:?', '') AS k FROM k2

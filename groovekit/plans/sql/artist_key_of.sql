-- Alias and artist key of every string s of the CTE texts. Alias: s itself if it has no opening bracket;
-- otherwise split on ' / '; a part with an opening
-- bracket ('[' or U+2329) becomes the text from its first opening to its last closing bracket (']' or
-- U+232A), or to the end when unclosed; parts trimmed and joined with ' / '. Key: fold Latin letters,
-- lower-case, delete 'the ', then 'and ', then spaces, '&', '+' and punctuation ('/' stays).
WITH k1 AS (
  SELECT s, CASE WHEN NOT regexp_matches(s, '[\[' || chr(9001) || ']') THEN s ELSE array_to_string(list_transform(string_split(s, ' / '), lambda p: trim(
    CASE WHEN NOT regexp_matches(p, '[\[' || chr(9001) || ']') THEN p
         WHEN regexp_matches(p, '[\[' || chr(9001) || '](.*)[\]' || chr(9002) || ']')
           THEN regexp_extract(p, '[\[' || chr(9001) || '](.*)[\]' || chr(9002) || ']', 1)
         ELSE regexp_extract(p, '[\[' || chr(9001) || '](.*)$', 1) END)), ' / ') END AS alias
  FROM texts
), k2 AS (SELECT s, alias, lower({latin_fold}) AS x FROM (SELECT s, alias, alias AS x FROM k1))
SELECT s, alias, translate(replace(replace(x, 'the ', ''), 'and ', ''), ' &+,-~;"''><`!()[]{}.:?', '') AS k FROM k2

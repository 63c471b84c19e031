-- Search responses with the checks of validate_search_payloads and the body: status 200, a JSON body, an
-- albums object with href, limit, offset, total and an items array; every item with its typed fields, an
-- artists array of objects with string href, id, name, type and uri, and an images array of objects with
-- integral height and width and a string url.
WITH p AS (SELECT response_id, status, body, coalesce(json_valid(body), false) AS parse_ok FROM search_responses),
a AS (SELECT response_id, json_extract(body, '$.albums.items[*]') AS els FROM p
      WHERE status = 200 AND parse_ok AND coalesce(json_type(body, '$.albums') = 'OBJECT', false) AND coalesce(json_type(body, '$.albums.href') = 'VARCHAR', false) AND coalesce(json_type(body, '$.albums.limit') IN ('BIGINT', 'UBIGINT', 'HUGEINT'), false) AND coalesce(json_type(body, '$.albums.offset') IN ('BIGINT', 'UBIGINT', 'HUGEINT'), false) AND coalesce(json_type(body, '$.albums.total') IN ('BIGINT', 'UBIGINT', 'HUGEINT'), false) AND coalesce(json_type(body, '$.albums.items') = 'ARRAY', false)),
e AS (SELECT response_id, unnest(els) AS it, generate_subscripts(els, 1) AS ipos FROM a),
ar AS (SELECT response_id, ipos, bool_and(coalesce(json_type(ar, '$.href') = 'VARCHAR', false) AND coalesce(json_type(ar, '$.id') = 'VARCHAR', false) AND coalesce(json_type(ar, '$.name') = 'VARCHAR', false) AND coalesce(json_type(ar, '$.type') = 'VARCHAR', false) AND coalesce(json_type(ar, '$.uri') = 'VARCHAR', false)) AS ok
       FROM (SELECT response_id, ipos, unnest(json_extract(it, '$.artists[*]')) AS ar FROM e
             WHERE coalesce(json_type(it, '$.artists') = 'ARRAY', false))
       GROUP BY response_id, ipos),
im AS (SELECT response_id, ipos, bool_and(coalesce(json_type(im, '$.height') IN ('BIGINT', 'UBIGINT', 'HUGEINT'), false) AND coalesce(json_type(im, '$.url') = 'VARCHAR', false) AND coalesce(json_type(im, '$.width') IN ('BIGINT', 'UBIGINT', 'HUGEINT'), false)) AS ok
       FROM (SELECT response_id, ipos, unnest(json_extract(it, '$.images[*]')) AS im FROM e
             WHERE coalesce(json_type(it, '$.images') = 'ARRAY', false))
       GROUP BY response_id, ipos),
ik AS (SELECT e.response_id, bool_and(
            coalesce(json_type(it, '$.album_type') = 'VARCHAR', false)
            AND coalesce(json_type(it, '$.artists') = 'ARRAY', false)
            AND coalesce(json_type(it, '$.href') = 'VARCHAR', false)
            AND coalesce(json_type(it, '$.id') = 'VARCHAR', false)
            AND coalesce(json_type(it, '$.images') = 'ARRAY', false)
            AND coalesce(json_type(it, '$.name') = 'VARCHAR', false)
            AND coalesce(json_type(it, '$.release_date') = 'VARCHAR', false)
            AND coalesce(json_type(it, '$.release_date_precision') = 'VARCHAR', false)
            AND coalesce(json_type(it, '$.total_tracks') IN ('BIGINT', 'UBIGINT', 'HUGEINT'), false)
            AND coalesce(json_type(it, '$.type') = 'VARCHAR', false)
            AND coalesce(json_type(it, '$.uri') = 'VARCHAR', false)
            AND coalesce(ar.ok, true) AND coalesce(im.ok, true)) AS ok, count(*) AS n
       FROM e LEFT JOIN ar USING (response_id, ipos) LEFT JOIN im USING (response_id, ipos)
       GROUP BY e.response_id),
c AS (SELECT p.response_id, p.status, p.parse_ok, p.body,
             a.response_id IS NOT NULL AND coalesce(ik.ok, true) AS schema_ok, coalesce(ik.n, 0) AS n
      FROM p LEFT JOIN a USING (response_id) LEFT JOIN ik USING (response_id))
SELECT response_id, body, status = 200 AND parse_ok AND schema_ok AS valid,
       CASE WHEN status <> 200 THEN 'status' WHEN NOT parse_ok THEN 'parse' WHEN NOT schema_ok THEN 'schema' END AS reason,
       CASE WHEN status = 200 AND parse_ok AND schema_ok THEN CAST(n AS INTEGER) END AS n_items
FROM c

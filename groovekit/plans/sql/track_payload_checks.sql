-- Album-track responses, one per response_id, with the checks of validate_track_payloads and the body:
-- status 200, a JSON body, an albums array whose non-null albums carry their typed fields and a tracks
-- object whose items all carry theirs (next and previous may be null).
WITH r AS (SELECT DISTINCT response_id, status, body FROM track_responses),
p AS (SELECT response_id, status, body, coalesce(json_valid(body), false) AS parse_ok FROM r),
a AS (SELECT response_id, json_extract(body, '$.albums[*]') AS els FROM p
      WHERE status = 200 AND parse_ok AND coalesce(json_type(body, '$.albums') = 'ARRAY', false)),
e AS (SELECT response_id, unnest(els) AS al, generate_subscripts(els, 1) AS apos FROM a),
i AS (SELECT response_id, apos, unnest(json_extract(al, '$.tracks.items[*]')) AS it FROM e
      WHERE json_type(al) <> 'NULL' AND coalesce(json_type(al, '$.tracks.items') = 'ARRAY', false)),
ik AS (SELECT response_id, apos, bool_and(
            coalesce(json_type(it, '$.artists') = 'ARRAY', false)
            AND coalesce(json_type(it, '$.disc_number') IN ('BIGINT', 'UBIGINT', 'HUGEINT'), false)
            AND coalesce(json_type(it, '$.duration_ms') IN ('BIGINT', 'UBIGINT', 'HUGEINT'), false)
            AND coalesce(json_type(it, '$.explicit') = 'BOOLEAN', false)
            AND coalesce(json_type(it, '$.href') = 'VARCHAR', false)
            AND coalesce(json_type(it, '$.id') = 'VARCHAR', false)
            AND coalesce(json_type(it, '$.is_local') = 'BOOLEAN', false)
            AND coalesce(json_type(it, '$.name') = 'VARCHAR', false)
            AND coalesce(json_type(it, '$.track_number') IN ('BIGINT', 'UBIGINT', 'HUGEINT'), false)
            AND coalesce(json_type(it, '$.type') = 'VARCHAR', false)
            AND coalesce(json_type(it, '$.uri') = 'VARCHAR', false)) AS ok
       FROM i GROUP BY response_id, apos),
ak AS (SELECT e.response_id,
         bool_and(json_type(e.al) = 'NULL' OR (
            coalesce(json_type(al, '$.artists') = 'ARRAY', false)
            AND coalesce(json_type(al, '$.album_type') = 'VARCHAR', false)
            AND coalesce(json_type(al, '$.id') = 'VARCHAR', false)
            AND coalesce(json_type(al, '$.name') = 'VARCHAR', false)
            AND coalesce(json_type(al, '$.popularity') IN ('BIGINT', 'UBIGINT', 'HUGEINT'), false)
            AND coalesce(json_type(al, '$.release_date') = 'VARCHAR', false)
            AND coalesce(json_type(al, '$.total_tracks') IN ('BIGINT', 'UBIGINT', 'HUGEINT'), false)
            AND coalesce(json_type(al, '$.uri') = 'VARCHAR', false)
            AND coalesce(json_type(al, '$.tracks') = 'OBJECT', false)
            AND coalesce(json_type(al, '$.tracks.href') = 'VARCHAR', false)
            AND coalesce(json_type(al, '$.tracks.limit') IN ('BIGINT', 'UBIGINT', 'HUGEINT'), false)
            AND coalesce(json_type(al, '$.tracks.offset') IN ('BIGINT', 'UBIGINT', 'HUGEINT'), false)
            AND coalesce(json_type(al, '$.tracks.total') IN ('BIGINT', 'UBIGINT', 'HUGEINT'), false)
            AND coalesce(json_type(al, '$.tracks.items') = 'ARRAY', false)
            AND coalesce(ik.ok, true))) AS ok,
         count(*) FILTER (WHERE json_type(e.al) <> 'NULL') AS n
       FROM e LEFT JOIN ik USING (response_id, apos) GROUP BY e.response_id),
c AS (SELECT p.response_id, p.status, p.parse_ok, p.body,
             a.response_id IS NOT NULL AND coalesce(ak.ok, true) AS schema_ok, coalesce(ak.n, 0) AS n
      FROM p LEFT JOIN a USING (response_id) LEFT JOIN ak USING (response_id))
SELECT response_id, body, status = 200 AND parse_ok AND schema_ok AS valid,
       CASE WHEN status <> 200 THEN 'status' WHEN NOT parse_ok THEN 'parse' WHEN NOT schema_ok THEN 'schema' END AS reason,
       CASE WHEN status = 200 AND parse_ok AND schema_ok THEN CAST(n AS INTEGER) END AS n_albums
FROM c

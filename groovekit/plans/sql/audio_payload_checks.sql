-- Audio responses, one per response_id, with the checks of validate_audio_payloads and the body:
-- status 200, a JSON body, an audio_features array whose non-null records carry a string id, numeric
-- features and integral key, mode, duration_ms and time_signature.
WITH r AS (SELECT DISTINCT response_id, status, body FROM audio_responses),
p AS (SELECT response_id, status, body, coalesce(json_valid(body), false) AS parse_ok FROM r),
a AS (SELECT response_id, json_extract(body, '$.audio_features[*]') AS els FROM p
      WHERE status = 200 AND parse_ok AND coalesce(json_type(body, '$.audio_features') = 'ARRAY', false)),
e AS (SELECT response_id, unnest(els) AS el FROM a),
k AS (SELECT response_id,
        bool_and(json_type(el) = 'NULL' OR (
            coalesce(json_type(el, '$.id') = 'VARCHAR', false)
            AND coalesce(json_type(el, '$.danceability') IN ('DOUBLE', 'BIGINT', 'UBIGINT', 'HUGEINT'), false)
            AND coalesce(json_type(el, '$.energy') IN ('DOUBLE', 'BIGINT', 'UBIGINT', 'HUGEINT'), false)
            AND coalesce(json_type(el, '$.key') IN ('BIGINT', 'UBIGINT', 'HUGEINT'), false)
            AND coalesce(json_type(el, '$.loudness') IN ('DOUBLE', 'BIGINT', 'UBIGINT', 'HUGEINT'), false)
            AND coalesce(json_type(el, '$.mode') IN ('BIGINT', 'UBIGINT', 'HUGEINT'), false)
            AND coalesce(json_type(el, '$.speechiness') IN ('DOUBLE', 'BIGINT', 'UBIGINT', 'HUGEINT'), false)
            AND coalesce(json_type(el, '$.acousticness') IN ('DOUBLE', 'BIGINT', 'UBIGINT', 'HUGEINT'), false)
            AND coalesce(json_type(el, '$.instrumentalness') IN ('DOUBLE', 'BIGINT', 'UBIGINT', 'HUGEINT'), false)
            AND coalesce(json_type(el, '$.liveness') IN ('DOUBLE', 'BIGINT', 'UBIGINT', 'HUGEINT'), false)
            AND coalesce(json_type(el, '$.valence') IN ('DOUBLE', 'BIGINT', 'UBIGINT', 'HUGEINT'), false)
            AND coalesce(json_type(el, '$.tempo') IN ('DOUBLE', 'BIGINT', 'UBIGINT', 'HUGEINT'), false)
            AND coalesce(json_type(el, '$.duration_ms') IN ('BIGINT', 'UBIGINT', 'HUGEINT'), false)
            AND coalesce(json_type(el, '$.time_signature') IN ('BIGINT', 'UBIGINT', 'HUGEINT'), false))) AS ok,
        count(*) FILTER (WHERE json_type(el) <> 'NULL') AS n
      FROM e GROUP BY response_id),
c AS (SELECT p.response_id, p.status, p.parse_ok, p.body,
             a.response_id IS NOT NULL AND coalesce(k.ok, true) AS schema_ok, coalesce(k.n, 0) AS n
      FROM p LEFT JOIN a USING (response_id) LEFT JOIN k USING (response_id))
SELECT response_id, body, status = 200 AND parse_ok AND schema_ok AS valid,
       CASE WHEN status <> 200 THEN 'status' WHEN NOT parse_ok THEN 'parse' WHEN NOT schema_ok THEN 'schema' END AS reason,
       CASE WHEN status = 200 AND parse_ok AND schema_ok THEN CAST(n AS INTEGER) END AS n_features
FROM c

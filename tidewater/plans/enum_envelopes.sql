-- One envelope per element of each usable enumeration reply, with positional fallback ids.
WITH replies AS (
    SELECT run_id, source, request_id, CAST(body AS JSON) AS doc
    FROM api_responses
    WHERE strategy = 'enum' AND status = 200 AND json_valid(body) AND json_type(body, '$.result') = 'ARRAY'
),
elements AS (
    SELECT run_id, source, request_id,
           unnest(CAST(json_extract(doc, '$.result') AS JSON[])) AS e,
           generate_subscripts(CAST(json_extract(doc, '$.result') AS JSON[]), 1) - 1 AS pos
    FROM replies
)
SELECT run_id, source, request_id,
       CASE WHEN e ->> '$.ID' IS NULL OR e ->> '$.ID' = ''
                 OR (json_type(e, '$.ID') IN ('UBIGINT', 'BIGINT', 'DOUBLE') AND CAST(e ->> '$.ID' AS DOUBLE) = 0)
            THEN CAST(pos AS VARCHAR) ELSE e ->> '$.ID' END AS id,
       true AS success,
       CAST(e AS VARCHAR) AS content
FROM elements

-- Deal categories from the latest usable category-list reply, with positional fallback ids.
WITH usable AS (
    SELECT request_id, fetched_at, CAST(body AS JSON) AS doc
    FROM api_responses
    WHERE source = 'crm.dealcategory' AND strategy = 'enum' AND status = 200
      AND json_valid(body) AND json_type(body, '$.result') = 'ARRAY'
),
latest AS (
    SELECT * FROM usable ORDER BY fetched_at DESC, request_id DESC LIMIT 1
),
elements AS (
    SELECT unnest(CAST(json_extract(doc, '$.result') AS JSON[])) AS e,
           generate_subscripts(CAST(json_extract(doc, '$.result') AS JSON[]), 1) - 1 AS pos
    FROM latest
)
SELECT CAST(CASE WHEN e ->> '$.ID' IS NULL OR e ->> '$.ID' = ''
                      OR (json_type(e, '$.ID') IN ('UBIGINT', 'BIGINT', 'DOUBLE') AND CAST(e ->> '$.ID' AS DOUBLE) = 0)
                 THEN pos ELSE CAST(e ->> '$.ID' AS INTEGER) END AS INTEGER) AS id,
       e ->> '$.NAME' AS name,
       CAST(nullif(e ->> '$.SORT', '') AS INTEGER) AS sort
FROM elements

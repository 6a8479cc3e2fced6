-- Per contact id, the successful reply of the greatest run (ties: attempt, request id).
WITH replies AS (
    SELECT run_id, attempt, request_id, CASE WHEN json_valid(body) THEN CAST(body AS JSON) END AS doc
    FROM api_responses
    WHERE source = 'crm.contact' AND strategy = 'detail' AND page_no IS NULL
),
records AS (
    SELECT run_id, attempt, request_id, json_extract(doc, '$.result') AS c
    FROM replies
    WHERE json_type(doc, '$.result') = 'OBJECT'
),
latest AS (
    SELECT * FROM records
    QUALIFY row_number() OVER (PARTITION BY CAST(c ->> '$.ID' AS BIGINT)
                               ORDER BY run_id DESC, attempt DESC, request_id DESC) = 1
)
SELECT CAST(c ->> '$.ID' AS BIGINT) AS id,
       nullif(c ->> '$.NAME', '') AS name,
       c ->> '$.LAST_NAME' AS last_name,
       c ->> '$.COMMENTS' AS comments,
       CAST(nullif(c ->> '$.DATE_CREATE', '') AS TIMESTAMPTZ) AS date_create,
       CAST(nullif(c ->> '$.DATE_MODIFY', '') AS TIMESTAMPTZ) AS date_modify,
       CAST(nullif(c ->> '$.ASSIGNED_BY_ID', '') AS BIGINT) AS assigned_by_id,
       CASE WHEN c ->> '$.SOURCE_ID' NOT IN ('', 'false') THEN c ->> '$.SOURCE_ID' END AS source_id,
       CASE WHEN c ->> '$.ADDRESS' NOT IN ('', 'false') THEN c ->> '$.ADDRESS' END AS address,
       CASE c ->> '$.UF_CRM_SCORE' WHEN 'true' THEN true WHEN 'Y' THEN true
                                   WHEN 'false' THEN false WHEN 'N' THEN false END AS score,
       CASE WHEN json_type(c, '$.UF_CRM_CAMPAIGN') = 'ARRAY'
            THEN CAST(json_extract(c, '$.UF_CRM_CAMPAIGN') AS INTEGER[]) END AS campaigns,
       CASE WHEN json_array_length(c, '$.EMAIL') > 0
            THEN list_transform(CAST(json_extract(c, '$.EMAIL') AS JSON[]), lambda e: e ->> '$.VALUE') END AS emails,
       CASE WHEN json_array_length(c, '$.PHONE') > 0
            THEN list_transform(CAST(json_extract(c, '$.PHONE') AS JSON[]), lambda e: e ->> '$.VALUE') END AS phones,
       run_id
FROM latest

-- Per-record CRM replies decoded to one envelope per listed record of each run and source.
WITH detail AS (
    SELECT *, CASE WHEN json_valid(body) THEN CAST(body AS JSON) END AS doc
    FROM api_responses WHERE strategy = 'detail'
),
listed AS (
    SELECT DISTINCT run_id, source, e ->> '$.ID' AS id
    FROM (
        SELECT run_id, source, unnest(CAST(json_extract(doc, '$.result') AS JSON[])) AS e
        FROM detail
        WHERE page_no IS NOT NULL AND json_type(doc, '$.result') = 'ARRAY'
    )
    WHERE e ->> '$.ID' IS NOT NULL
),
requests AS (
    SELECT run_id, source, regexp_extract(url, 'id=([^&=]*)$', 1) AS id, attempt, request_id, url, status, body, doc,
           count(*) OVER (PARTITION BY run_id, source, regexp_extract(url, 'id=([^&=]*)$', 1)) AS attempts
    FROM detail
    WHERE page_no IS NULL
    QUALIFY row_number() OVER (PARTITION BY run_id, source, regexp_extract(url, 'id=([^&=]*)$', 1)
                               ORDER BY attempt DESC, request_id DESC) = 1
)
SELECT l.run_id, l.source, l.id,
       (r.doc IS NOT NULL AND json_extract(r.doc, '$.result') IS NOT NULL) AS success,
       CASE
           WHEN r.doc IS NOT NULL AND json_extract(r.doc, '$.result') IS NOT NULL
               THEN CAST(json_extract(r.doc, '$.result') AS VARCHAR)
           WHEN r.doc IS NOT NULL
               THEN CAST(json_object('ERROR', 'no result',
                                     'URL', regexp_replace(r.url, '(/rest/[0-9]+/)[^/?#]*', '\1***'),
                                     'STATUS_CODE', r.status) AS VARCHAR)
           ELSE CAST(json_object('ERROR', 'invalid JSON', 'DATA', r.body) AS VARCHAR)
       END AS content,
       CAST(r.attempts AS INTEGER) AS attempts
FROM listed l JOIN requests r USING (run_id, source, id)

-- Control rows with attempt and success times folded from the landed replies.
WITH parsed AS (
    SELECT *, CASE WHEN json_valid(body) THEN CAST(body AS JSON) END AS doc
    FROM api_responses
),
replies AS (
    SELECT run_id, source, fetched_at,
           (page_no IS NOT NULL OR strategy IN ('enum', 'fields')) AS counted,
           coalesce(status = 200
               AND doc IS NOT NULL
               AND CASE WHEN strategy = 'fields' THEN json_type(doc, '$.result') = 'OBJECT'
                        WHEN json_type(doc, '$.result') = 'ARRAY'
                        THEN coalesce(list_bool_and(list_transform(
                                 CAST(json_extract(doc, '$.result') AS JSON[]), lambda e: json_type(e) = 'OBJECT')), true)
                        ELSE false
                   END, false) AS valid
    FROM parsed
),
extracts AS (
    SELECT run_id, source, bool_and(NOT counted OR valid) AS ok, max(fetched_at) AS last_at
    FROM replies GROUP BY run_id, source
),
per_source AS (
    SELECT source, max(last_at) AS attempt_at, max(last_at) FILTER (WHERE ok) AS success_at
    FROM extracts GROUP BY source
)
SELECT c.id, c.source_name,
       greatest(c.last_sync_attempt_at, p.attempt_at) AS last_sync_attempt_at,
       greatest(c.last_successful_sync_at, p.success_at) AS last_successful_sync_at
FROM sync_config c LEFT JOIN per_source p ON p.source = c.source_name

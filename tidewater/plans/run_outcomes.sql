-- Per run: sources, accepted extracts, start, end and elapsed time.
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
    SELECT run_id, source, bool_and(NOT counted OR valid) AS ok,
           min(fetched_at) AS first_at, max(fetched_at) AS last_at
    FROM replies GROUP BY run_id, source
)
SELECT run_id,
       count(*) AS tables_planned,
       count(*) FILTER (WHERE ok) AS tables_loaded,
       min(first_at) AS started_at,
       max(last_at) AS finished_at,
       format('{}:{:02d}:{:02d}',
              (s // 3600), ((s % 3600) // 60), (s % 60)) AS elapsed
FROM (SELECT *, CAST(floor(epoch(max(last_at) OVER (PARTITION BY run_id))
                           - epoch(min(first_at) OVER (PARTITION BY run_id))) AS BIGINT) AS s
      FROM extracts)
GROUP BY run_id, s

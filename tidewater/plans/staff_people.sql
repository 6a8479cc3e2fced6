-- Distinct people of the task requester, assignee and tester properties and the wiki owner property.
WITH pages AS (
    SELECT CAST(content AS JSON) AS doc
    FROM raw_ws_page
    WHERE success AND json_valid(content)
),
props AS (
    SELECT doc ->> '$.parent.database_id' AS database_id, p.value AS prop
    FROM pages, json_each(doc, '$.properties') p
),
people AS (
    SELECT unnest(CAST(json_extract(prop, '$.people') AS JSON[])) AS person
    FROM props
    WHERE json_type(prop, '$.people') = 'ARRAY'
      AND ((database_id = '3f2a9c1e-5b7d-4e21-9a0c-7d1e2b3c4a50' AND prop ->> '$.id' IN ('%3ErQ', 'as%5Eg', 'ts%25t'))
        OR (database_id = '8c1d0e2f-6a4b-4c3d-8e9f-0a1b2c3d4e5f' AND prop ->> '$.id' = 'ow%3An'))
)
SELECT DISTINCT person ->> '$.id' AS id,
       person ->> '$.name' AS name,
       person ->> '$.person.email' AS email,
       person ->> '$.avatar_url' AS avatar
FROM people

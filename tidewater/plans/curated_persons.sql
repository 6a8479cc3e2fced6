-- Legal entities: same-name keys cast, one row per content id.
SELECT DISTINCT
       CAST(content ->> '$.id' AS BIGINT) AS id,
       CAST(content ->> '$.type' AS INTEGER) AS type,
       content ->> '$.company_name' AS company_name,
       content ->> '$.social_name' AS social_name,
       content ->> '$.registration_code' AS registration_code,
       CAST(content ->> '$.time_creation' AS TIMESTAMP) AS time_creation,
       CAST(content ->> '$.time_modification' AS TIMESTAMP) AS time_modification
FROM raw_sales_person

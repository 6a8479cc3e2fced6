-- The code dictionary, one row per envelope.
SELECT content ->> '$.domain' AS domain,
       CAST(content ->> '$.value' AS INTEGER) AS value,
       content ->> '$.language' AS language,
       content ->> '$.description' AS description,
       content ->> '$.short_description' AS short_description,
       CAST(content ->> '$.time_creation' AS TIMESTAMP) AS time_creation,
       CAST(content ->> '$.id_user_creation' AS BIGINT) AS id_user_creation
FROM raw_sales_domain

-- Staff users without the password hash, one row per content id.
SELECT DISTINCT
       CAST(content ->> '$.id' AS BIGINT) AS id,
       content ->> '$.username' AS username,
       CAST(content ->> '$.status' AS INTEGER) AS status,
       CAST(content ->> '$.type' AS INTEGER) AS type,
       content ->> '$.first_name' AS first_name,
       content ->> '$.last_name' AS last_name,
       content ->> '$.nick_name' AS nick_name,
       CAST(content ->> '$.birthday' AS DATE) AS birthday,
       CAST(content ->> '$.validated' AS BOOLEAN) AS validated,
       CAST(content ->> '$.last_access' AS TIMESTAMP) AS last_access,
       CAST(content ->> '$.time_creation' AS TIMESTAMP) AS time_creation,
       CAST(content ->> '$.time_modification' AS TIMESTAMP) AS time_modification,
       CAST(content ->> '$.is_admin' AS BOOLEAN) AS is_admin
FROM raw_sales_user

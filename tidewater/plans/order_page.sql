-- The second page of 5000 curated orders ordered by id.
WITH orders AS (
    SELECT DISTINCT
           CAST(content ->> '$.id' AS BIGINT) AS id,
           CAST(content ->> '$.id_customer' AS BIGINT) AS id_customer,
           CAST(content ->> '$.total_value' AS DECIMAL(38, 9)) AS total_value,
           CAST(content ->> '$.time_modification' AS TIMESTAMP) AS time_modification
    FROM raw_sales_invoice
)
SELECT * FROM orders ORDER BY id NULLS LAST LIMIT 5000 OFFSET 5000

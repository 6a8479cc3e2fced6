-- Sales orders: same-name keys cast, tags parsed from database array text, one row per content id.
WITH orders AS (
    SELECT DISTINCT content FROM raw_sales_invoice
),
tagged AS (
    SELECT content,
           content ->> '$.tags' AS tags_text,
           substr(content ->> '$.tags', 2, length(content ->> '$.tags') - 2) AS tags_inner
    FROM orders
)
SELECT CAST(content ->> '$.id' AS BIGINT) AS id,
       CAST(content ->> '$.id_customer' AS BIGINT) AS id_customer,
       CAST(content ->> '$.type' AS INTEGER) AS type,
       CAST(content ->> '$.nature' AS INTEGER) AS nature,
       CAST(content ->> '$.status' AS INTEGER) AS status,
       CAST(content ->> '$.delivery_forecast' AS TIMESTAMP) AS delivery_forecast,
       CAST(content ->> '$.deadline' AS INTEGER) AS deadline,
       CAST(content ->> '$.client' AS BIGINT) AS client,
       CAST(content ->> '$.payment_method' AS INTEGER) AS payment_method,
       CAST(content ->> '$.value' AS DECIMAL(38, 9)) AS value,
       CAST(content ->> '$.tax' AS DECIMAL(38, 9)) AS tax,
       CAST(content ->> '$.freight' AS DECIMAL(38, 9)) AS freight,
       CAST(content ->> '$.discount' AS DECIMAL(38, 9)) AS discount,
       CAST(content ->> '$.total_value' AS DECIMAL(38, 9)) AS total_value,
       CAST(content ->> '$.advance' AS DECIMAL(38, 9)) AS advance,
       CAST(content ->> '$.automatic_freight' AS BOOLEAN) AS automatic_freight,
       CAST(content ->> '$.id_user_creation' AS BIGINT) AS id_user_creation,
       CAST(content ->> '$.time_creation' AS TIMESTAMP) AS time_creation,
       CAST(content ->> '$.id_user_modification' AS BIGINT) AS id_user_modification,
       CAST(content ->> '$.time_modification' AS TIMESTAMP) AS time_modification,
       CAST(content ->> '$.id_invoice' AS BIGINT) AS id_invoice,
       content ->> '$.notes' AS notes,
       CAST(content ->> '$.automatic_discount' AS BOOLEAN) AS automatic_discount,
       CAST(content ->> '$.discount_percentage' AS DECIMAL(38, 9)) AS discount_percentage,
       CASE
           WHEN tags_text IS NULL THEN NULL
           WHEN tags_inner = '' THEN []::VARCHAR[]
           ELSE list_transform(
               regexp_extract_all(tags_inner, '(?:^|,)("(?:[^"\\]|\\.)*"|[^,]*)', 1),
               lambda t: CASE
                   WHEN starts_with(t, '"') THEN regexp_replace(substr(t, 2, length(t) - 2), '\\(.)', '\1', 'g')
                   WHEN upper(t) = 'NULL' THEN NULL
                   ELSE t
               END)
       END AS tags,
       content ->> '$.integration_code' AS integration_code
FROM tagged

-- Sales customers with codes decoded, staff resolved, legal entity and ordered churn labels.
WITH customers AS (
    SELECT DISTINCT
           CAST(content ->> '$.id' AS BIGINT) AS id,
           CAST(content ->> '$.type' AS INTEGER) AS type,
           CAST(content ->> '$.status' AS INTEGER) AS status,
           content ->> '$.language' AS language,
           CAST(content ->> '$.id_user_creation' AS BIGINT) AS id_user_creation,
           CAST(content ->> '$.time_creation' AS TIMESTAMP) AS time_creation,
           CAST(content ->> '$.id_user_modification' AS BIGINT) AS id_user_modification,
           CAST(content ->> '$.time_modification' AS TIMESTAMP) AS time_modification,
           CAST(content ->> '$.person' AS BIGINT) AS person,
           CAST(content ->> '$.integration_type' AS INTEGER) AS integration_type,
           CAST(content ->> '$.manager' AS BIGINT) AS manager,
           CAST(content ->> '$.churn_request_time' AS TIMESTAMP) AS churn_request_time,
           CAST(content ->> '$.churn_confirm_time' AS TIMESTAMP) AS churn_confirm_time,
           content ->> '$.churn_reason' AS churn_reason_text,
           CAST(content ->> '$.billing_type' AS INTEGER) AS billing_type,
           CAST(content ->> '$.payment_type' AS INTEGER) AS payment_type,
           CAST(content ->> '$.cycle_type' AS INTEGER) AS cycle_type,
           CAST(content ->> '$.stage' AS INTEGER) AS stage
    FROM raw_sales_customer
),
codes AS (
    SELECT content ->> '$.domain' AS domain,
           CAST(content ->> '$.value' AS INTEGER) AS value,
           content ->> '$.description' AS description
    FROM raw_sales_domain
),
users AS (
    SELECT DISTINCT CAST(content ->> '$.id' AS BIGINT) AS id,
           (content ->> '$.first_name') || ' ' || (content ->> '$.last_name') AS full_name,
           content ->> '$.username' AS username
    FROM raw_sales_user
),
persons AS (
    SELECT DISTINCT CAST(content ->> '$.id' AS BIGINT) AS id,
           content ->> '$.company_name' AS company_name,
           content ->> '$.social_name' AS social_name,
           content ->> '$.registration_code' AS registration_code
    FROM raw_sales_person
),
reasons AS (
    SELECT c.id, string_agg(d.description, ';' ORDER BY r.pos, d.description) AS churn_reasons
    FROM customers c,
         LATERAL (SELECT unnest(string_split(trim(c.churn_reason_text, '{}'), ',')) AS code,
                         generate_subscripts(string_split(trim(c.churn_reason_text, '{}'), ','), 1) AS pos) r
    JOIN codes d ON d.domain = 'CHURN_REASON' AND d.value = CAST(nullif(r.code, '') AS INTEGER)
    GROUP BY c.id
)
SELECT c.id,
       t.description AS customer_type,
       s.description AS status,
       c.language,
       u1.full_name AS created_by, u1.username AS created_by_email, c.time_creation AS created_at,
       u2.full_name AS modified_by, u2.username AS modified_by_email, c.time_modification AS modified_at,
       i.description AS integration_type,
       p.company_name, p.social_name AS trade_name, p.registration_code,
       b.description AS billing_type,
       f.description AS payment_form,
       rt.description AS recurrence_type,
       u3.full_name AS success_manager, u3.username AS success_manager_email,
       c.churn_request_time AS churn_requested_at, c.churn_confirm_time AS churn_confirmed_at,
       coalesce(r.churn_reasons, '') AS churn_reasons
FROM customers c
LEFT JOIN codes t ON t.domain = 'CUSTOMER_TYPE' AND t.value = c.type
LEFT JOIN codes s ON s.domain = 'CUSTOMER_STATUS' AND s.value = c.status
LEFT JOIN codes i ON i.domain = 'INTEGRATION_TYPE' AND i.value = c.integration_type
LEFT JOIN codes b ON b.domain = 'BILLING_TYPE' AND b.value = c.billing_type
LEFT JOIN codes f ON f.domain = 'PAYMENT_FORM' AND f.value = c.payment_type
LEFT JOIN codes rt ON rt.domain = 'RECURRENCE_TYPE' AND rt.value = c.cycle_type
LEFT JOIN codes st ON st.domain = 'CUSTOMER_STAGE' AND st.value = c.stage
LEFT JOIN users u1 ON u1.id = c.id_user_creation
LEFT JOIN users u2 ON u2.id = c.id_user_modification
LEFT JOIN users u3 ON u3.id = c.manager
LEFT JOIN persons p ON p.id = c.person
LEFT JOIN reasons r ON r.id = c.id

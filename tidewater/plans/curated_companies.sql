-- CRM companies from successful envelopes, one row per envelope id.
WITH ok AS (
    SELECT DISTINCT id, content FROM raw_crm_company WHERE success
),
typed AS (
    SELECT CAST(id AS BIGINT) AS id,
           content ->> '$.TITLE' AS title,
           content ->> '$.COMPANY_TYPE' AS company_type,
           content ->> '$.INDUSTRY' AS industry,
           content ->> '$.EMPLOYEES' AS employees,
           CAST(nullif(content ->> '$.REVENUE', '') AS DECIMAL(38, 9)) AS revenue,
           content ->> '$.CURRENCY_ID' AS currency_id,
           CASE content ->> '$.OPENED' WHEN 'Y' THEN true WHEN 'N' THEN false END AS opened,
           CASE content ->> '$.HAS_EMAIL' WHEN 'Y' THEN true WHEN 'N' THEN false END AS has_email,
           CASE content ->> '$.HAS_PHONE' WHEN 'Y' THEN true WHEN 'N' THEN false END AS has_phone,
           CASE content ->> '$.IS_MY_COMPANY' WHEN 'Y' THEN true WHEN 'N' THEN false END AS is_my_company,
           CAST(nullif(content ->> '$.DATE_CREATE', '') AS TIMESTAMPTZ) AS date_create,
           CAST(nullif(content ->> '$.DATE_MODIFY', '') AS TIMESTAMPTZ) AS date_modify,
           CAST(nullif(content ->> '$.CREATED_BY_ID', '') AS BIGINT) AS created_by_id,
           CAST(nullif(content ->> '$.MODIFY_BY_ID', '') AS BIGINT) AS modify_by_id,
           CAST(nullif(content ->> '$.ASSIGNED_BY_ID', '') AS BIGINT) AS assigned_by_id,
           CAST(nullif(content ->> '$.LAST_ACTIVITY_BY', '') AS BIGINT) AS last_activity_by,
           CAST(nullif(content ->> '$.LAST_ACTIVITY_TIME', '') AS TIMESTAMPTZ) AS last_activity_time,
           CASE WHEN json_type(content, '$.WEB') = 'ARRAY' THEN content ->> '$.WEB[0].VALUE' END AS website,
           content ->> '$.COMMENTS' AS comments,
           CAST(nullif(content ->> '$.LEAD_ID', '') AS BIGINT) AS lead_id,
           content ->> '$.ADDRESS_2' AS address_2,
           nullif(replace(replace(replace(content ->> '$.UF_CRM_TAX_NUMBER', 'false', ''), '#N/A', ''), '[]', ''), '') AS tax_number,
           nullif(replace(replace(replace(content ->> '$.UF_CRM_TRADE_NAME', 'false', ''), '#N/A', ''), '[]', ''), '') AS trade_name,
           CAST(nullif(replace(replace(replace(content ->> '$.UF_CRM_COMPANY_STATUS', 'false', ''), '#N/A', ''), '[]', ''), '') AS INTEGER) AS company_status,
           CAST(nullif(replace(replace(replace(content ->> '$.UF_CRM_ORDERS_MONTH', 'false', ''), '#N/A', ''), '[]', ''), '') AS INTEGER) AS orders_month
    FROM ok
)
SELECT DISTINCT * FROM typed

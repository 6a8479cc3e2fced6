-- CRM companies with four user ids resolved to e-mail addresses (left joins).
WITH companies AS (
    SELECT DISTINCT
           CAST(id AS BIGINT) AS id,
           content ->> '$.TITLE' AS title,
           nullif(replace(replace(replace(content ->> '$.UF_CRM_TAX_NUMBER', 'false', ''), '#N/A', ''), '[]', ''), '') AS tax_number,
           CASE WHEN json_type(content, '$.WEB') = 'ARRAY' THEN content ->> '$.WEB[0].VALUE' END AS website,
           CASE content ->> '$.OPENED' WHEN 'Y' THEN true WHEN 'N' THEN false END AS opened,
           CAST(nullif(content ->> '$.LEAD_ID', '') AS BIGINT) AS lead_id,
           CAST(nullif(content ->> '$.REVENUE', '') AS DECIMAL(38, 9)) AS revenue,
           content ->> '$.INDUSTRY' AS industry,
           content ->> '$.EMPLOYEES' AS employees,
           content ->> '$.COMPANY_TYPE' AS company_type,
           CAST(nullif(content ->> '$.DATE_CREATE', '') AS TIMESTAMPTZ) AS created_at,
           CAST(nullif(content ->> '$.CREATED_BY_ID', '') AS BIGINT) AS created_by_id,
           CAST(nullif(content ->> '$.DATE_MODIFY', '') AS TIMESTAMPTZ) AS modified_at,
           CAST(nullif(content ->> '$.MODIFY_BY_ID', '') AS BIGINT) AS modify_by_id,
           CAST(nullif(content ->> '$.ASSIGNED_BY_ID', '') AS BIGINT) AS assigned_by_id,
           CAST(nullif(content ->> '$.LAST_ACTIVITY_TIME', '') AS TIMESTAMPTZ) AS last_activity_at,
           CAST(nullif(content ->> '$.LAST_ACTIVITY_BY', '') AS BIGINT) AS last_activity_by_id,
           nullif(replace(replace(replace(content ->> '$.UF_CRM_TRADE_NAME', 'false', ''), '#N/A', ''), '[]', ''), '') AS trade_name,
           CAST(nullif(replace(replace(replace(content ->> '$.UF_CRM_COMPANY_STATUS', 'false', ''), '#N/A', ''), '[]', ''), '') AS INTEGER) AS company_status,
           CAST(nullif(replace(replace(replace(content ->> '$.UF_CRM_ORDERS_MONTH', 'false', ''), '#N/A', ''), '[]', ''), '') AS INTEGER) AS orders_month
    FROM raw_crm_company WHERE success
),
users AS (
    SELECT DISTINCT CAST(id AS BIGINT) AS id, content ->> '$.EMAIL' AS email
    FROM raw_crm_user WHERE success
)
SELECT c.id, c.title, c.tax_number, c.website, c.opened, c.lead_id, c.revenue, c.industry, c.employees,
       c.company_type, c.created_at, u1.email AS created_by, c.modified_at, u2.email AS modified_by,
       u3.email AS assigned_by, c.last_activity_at, u4.email AS last_activity_by, c.trade_name,
       c.company_status, c.orders_month
FROM companies c
LEFT JOIN users u1 ON u1.id = c.created_by_id
LEFT JOIN users u2 ON u2.id = c.modify_by_id
LEFT JOIN users u3 ON u3.id = c.assigned_by_id
LEFT JOIN users u4 ON u4.id = c.last_activity_by_id

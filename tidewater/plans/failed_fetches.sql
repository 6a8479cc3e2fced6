-- Failed envelopes of every raw table with their error members.
WITH failed AS (
    SELECT 'raw_sales_invoice' AS data_source, id, content FROM raw_sales_invoice WHERE success = false
    UNION ALL SELECT 'raw_sales_customer', id, content FROM raw_sales_customer WHERE success = false
    UNION ALL SELECT 'raw_sales_person', id, content FROM raw_sales_person WHERE success = false
    UNION ALL SELECT 'raw_sales_user', id, content FROM raw_sales_user WHERE success = false
    UNION ALL SELECT 'raw_sales_domain', id, content FROM raw_sales_domain WHERE success = false
    UNION ALL SELECT 'raw_crm_deal', id, content FROM raw_crm_deal WHERE success = false
    UNION ALL SELECT 'raw_crm_company', id, content FROM raw_crm_company WHERE success = false
    UNION ALL SELECT 'raw_crm_user', id, content FROM raw_crm_user WHERE success = false
    UNION ALL SELECT 'raw_crm_userfield', id, content FROM raw_crm_userfield WHERE success = false
    UNION ALL SELECT 'raw_ws_page', id, content FROM raw_ws_page WHERE success = false
)
SELECT data_source,
       TIMESTAMPTZ '2025-06-25 00:00:00+00' AS checked_at,
       id,
       content ->> '$.ERROR' AS message,
       content ->> '$.URL' AS url,
       content ->> '$.STATUS_CODE' AS status_code
FROM failed

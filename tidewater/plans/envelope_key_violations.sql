-- Envelope ids occurring more than once, and NULL ids, per raw table.
WITH ids AS (
    SELECT 'raw_sales_invoice' AS table_name, id FROM raw_sales_invoice
    UNION ALL SELECT 'raw_sales_customer', id FROM raw_sales_customer
    UNION ALL SELECT 'raw_sales_person', id FROM raw_sales_person
    UNION ALL SELECT 'raw_sales_user', id FROM raw_sales_user
    UNION ALL SELECT 'raw_sales_domain', id FROM raw_sales_domain
    UNION ALL SELECT 'raw_crm_deal', id FROM raw_crm_deal
    UNION ALL SELECT 'raw_crm_company', id FROM raw_crm_company
    UNION ALL SELECT 'raw_crm_user', id FROM raw_crm_user
    UNION ALL SELECT 'raw_crm_userfield', id FROM raw_crm_userfield
    UNION ALL SELECT 'raw_ws_page', id FROM raw_ws_page
)
SELECT table_name, id AS key_value, count(*) AS occurrences
FROM ids
GROUP BY table_name, id
HAVING id IS NULL OR count(*) > 1

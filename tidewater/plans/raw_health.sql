-- Per raw table: envelopes, failed and unflagged fetches, distinct and repeated ids.
WITH rows AS (
    SELECT 'raw_sales_invoice' AS table_name, id, success FROM raw_sales_invoice
    UNION ALL SELECT 'raw_sales_customer', id, success FROM raw_sales_customer
    UNION ALL SELECT 'raw_sales_person', id, success FROM raw_sales_person
    UNION ALL SELECT 'raw_sales_user', id, success FROM raw_sales_user
    UNION ALL SELECT 'raw_sales_domain', id, success FROM raw_sales_domain
    UNION ALL SELECT 'raw_crm_deal', id, success FROM raw_crm_deal
    UNION ALL SELECT 'raw_crm_company', id, success FROM raw_crm_company
    UNION ALL SELECT 'raw_crm_user', id, success FROM raw_crm_user
    UNION ALL SELECT 'raw_crm_userfield', id, success FROM raw_crm_userfield
    UNION ALL SELECT 'raw_ws_page', id, success FROM raw_ws_page
),
per_id AS (
    SELECT table_name, id, count(*) AS copies,
           count(*) FILTER (WHERE success = false) AS failed,
           count(*) FILTER (WHERE success IS NULL) AS unflagged
    FROM rows GROUP BY table_name, id
)
SELECT table_name,
       sum(copies)::BIGINT AS envelopes,
       sum(failed)::BIGINT AS failed,
       sum(unflagged)::BIGINT AS unflagged,
       count(*) FILTER (WHERE id IS NOT NULL) AS distinct_ids,
       count(*) FILTER (WHERE copies > 1) AS repeated_ids
FROM per_id GROUP BY table_name

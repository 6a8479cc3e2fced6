-- Order envelopes changed on or after 2025-06-24 minus the configured days (wall-clock).
SELECT i.id, i.success, i.content
FROM raw_sales_invoice i,
     (SELECT days_interval AS d FROM sync_config WHERE origin = 'sales' AND source_name = 'invoice') c
WHERE coalesce(c.d, 0) = 0
   OR CAST(i.content ->> '$.time_modification' AS TIMESTAMP) >= TIMESTAMP '2025-06-24 00:00:00' - to_days(c.d)

-- Active CRM sources with raw target and exclusive look-back cutoff as of 2025-06-24.
SELECT id,
       source_name,
       extraction_strategy,
       'crm_raw_' || replace(target_name, '.', '_') AS raw_table,
       CASE WHEN days_interval > 0
            THEN TIMESTAMPTZ '2025-06-24 00:00:00+00' - to_days(days_interval) END AS cutoff,
       false AS inclusive
FROM sync_config
WHERE origin = 'crm' AND active

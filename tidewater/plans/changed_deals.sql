-- Successful deal envelopes modified strictly after 2025-06-24 minus the configured days (UTC).
SELECT r.id, r.success, r.content
FROM raw_crm_deal r,
     (SELECT days_interval AS d FROM sync_config WHERE origin = 'crm' AND source_name = 'crm.deal') c
WHERE r.success
  AND (coalesce(c.d, 0) = 0
       OR CAST(nullif(r.content ->> '$.DATE_MODIFY', '') AS TIMESTAMPTZ)
          > TIMESTAMPTZ '2025-06-24 00:00:00+00' - to_days(c.d))

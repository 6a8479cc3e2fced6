-- Distinct top-level keys of deal contents that are JSON objects.
SELECT DISTINCT unnest(json_keys(content)) AS key
FROM raw_crm_deal
WHERE json_valid(content) AND json_type(content) = 'OBJECT'

-- Distinct (database, property id, display name, kind) over all pages with properties.
SELECT DISTINCT
       content ->> '$.parent.database_id' AS database_id,
       p.value ->> '$.id' AS property_id,
       p.key AS property_name,
       p.value ->> '$.type' AS property_type
FROM (SELECT content FROM raw_ws_page
      WHERE json_valid(content) AND json_type(content, '$.properties') = 'OBJECT') pages,
     json_each(CAST(content AS JSON), '$.properties') p

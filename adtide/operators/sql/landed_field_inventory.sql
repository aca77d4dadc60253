-- Top-level fields per resource over all used records: records having it, first and last load, tenants.
WITH pg AS (
    SELECT *, coalesce(json_valid(body) AND json_type(body) = 'OBJECT' AND json_type(body, '$.data') = 'ARRAY', false) AS valid
    FROM api_pages
),
used AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY tenant_id, resource, load_id, page_no ORDER BY valid DESC, landed_at DESC) AS rn
        FROM pg
    ) WHERE rn = 1 AND valid
),
recs AS (
    SELECT tenant_id, resource, load_id, json_extract(body, '$.data[' || pos || ']') AS r
    FROM (SELECT *, unnest(range(CAST(json_array_length(body, '$.data') AS BIGINT))) AS pos FROM used)
),
fields AS (SELECT tenant_id, resource, load_id, unnest(list_distinct(json_keys(r))) AS field_name FROM recs)
SELECT resource, field_name, CAST(count(*) AS BIGINT) AS records, min(load_id) AS first_load_id,
       max(load_id) AS last_load_id, CAST(count(DISTINCT tenant_id) AS BIGINT) AS tenants
FROM fields GROUP BY ALL

-- Landed page rows not used: malformed bodies, and valid copies superseded by the used one.
WITH pg AS (
    SELECT *, coalesce(json_valid(body) AND json_type(body) = 'OBJECT' AND json_type(body, '$.data') = 'ARRAY', false) AS valid
    FROM api_pages
),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY tenant_id, resource, load_id, page_no ORDER BY valid DESC, landed_at DESC) AS rn
    FROM pg
)
SELECT tenant_id, resource, load_id, page_no, landed_at,
       CASE WHEN valid THEN 'duplicate' ELSE 'malformed' END AS reason, CAST(length(body) AS INTEGER) AS body_length
FROM ranked WHERE NOT (rn = 1 AND valid)

-- Per tenant, resource and load: pages, pages without a valid copy, records used, landing times.
WITH pg AS (
    SELECT *, coalesce(json_valid(body) AND json_type(body) = 'OBJECT' AND json_type(body, '$.data') = 'ARRAY', false) AS valid
    FROM api_pages
),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY tenant_id, resource, load_id, page_no ORDER BY valid DESC, landed_at DESC) AS rn
    FROM pg
)
SELECT tenant_id, resource, load_id,
       CAST(count(DISTINCT page_no) AS BIGINT) AS pages,
       CAST(count(*) FILTER (WHERE rn = 1 AND NOT valid) AS BIGINT) AS malformed_pages,
       CAST(coalesce(sum(CASE WHEN rn = 1 AND valid THEN json_array_length(body, '$.data') END), 0) AS BIGINT) AS records,
       min(landed_at) AS first_landed_at, max(landed_at) AS last_landed_at
FROM ranked GROUP BY ALL

-- One row per record of the usable copy of every landed page, with its id text and field count.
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
    SELECT tenant_id, resource, load_id, page_no, pos, json_extract(body, '$.data[' || pos || ']') AS r
    FROM (SELECT *, unnest(range(CAST(json_array_length(body, '$.data') AS BIGINT))) AS pos FROM used)
)
SELECT tenant_id, resource, load_id, page_no, CAST(pos AS INTEGER) AS position,
       json_extract_string(r, '$.id') AS record_id, CAST(len(list_distinct(json_keys(r))) AS INTEGER) AS n_fields
FROM recs

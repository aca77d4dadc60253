-- Current campaigns: records of each tenant's greatest entity load (usable page copies only),
-- the last record per id in page order, typed; uncastable values read NULL.
WITH loads AS (
    SELECT tenant_id, max(load_id) AS load_id FROM api_pages
    WHERE resource IN ('campaigns', 'ad_sets', 'ads', 'ad_creatives', 'leads') GROUP BY ALL
),
pg AS (
    SELECT p.*, coalesce(json_valid(body) AND json_type(body) = 'OBJECT' AND json_type(body, '$.data') = 'ARRAY', false) AS valid
    FROM api_pages p JOIN loads l ON p.tenant_id = l.tenant_id AND p.load_id = l.load_id
    WHERE resource = 'campaigns'
),
used AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY tenant_id, resource, load_id, page_no ORDER BY valid DESC, landed_at DESC) AS rn
        FROM pg
    ) WHERE rn = 1 AND valid
),
recs AS (
    SELECT tenant_id, load_id, page_no, pos, json_extract(body, '$.data[' || pos || ']') AS r
    FROM (SELECT *, unnest(range(CAST(json_array_length(body, '$.data') AS BIGINT))) AS pos FROM used)
),
typed AS (
    SELECT tenant_id, load_id, page_no, pos,
           TRY_CAST(json_extract_string(r, '$.id') AS BIGINT) AS id,
           try_strptime(json_extract_string(r, '$.updated_time'), '%Y-%m-%dT%H:%M:%S%z') AS updated_time,
           try_strptime(json_extract_string(r, '$.created_time'), '%Y-%m-%dT%H:%M:%S%z') AS created_time,
           json_extract_string(r, '$.name') AS name, json_extract_string(r, '$.status') AS status,
           json_extract_string(r, '$.effective_status') AS effective_status,
           json_extract_string(r, '$.objective') AS objective,
           try_strptime(json_extract_string(r, '$.start_time'), '%Y-%m-%dT%H:%M:%S%z') AS start_time,
           try_strptime(json_extract_string(r, '$.stop_time'), '%Y-%m-%dT%H:%M:%S%z') AS stop_time,
           TRY_CAST(json_extract_string(r, '$.daily_budget') AS BIGINT) AS daily_budget,
           TRY_CAST(json_extract_string(r, '$.lifetime_budget') AS BIGINT) AS lifetime_budget
    FROM recs
)
SELECT tenant_id, id, updated_time, created_time, name, status, effective_status, objective, start_time, stop_time,
       daily_budget, lifetime_budget, load_id
FROM (
    SELECT *, row_number() OVER (PARTITION BY tenant_id, id ORDER BY page_no DESC, pos DESC) AS rn
    FROM typed WHERE id IS NOT NULL
) WHERE rn = 1

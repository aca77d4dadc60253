-- Current ad sets with promoted object and targeting ages as parent__child columns.
WITH s AS (
SELECT tenant_id, id, name, effective_status, campaign_id, daily_budget, lifetime_budget, billing_event, bid_amount, promoted_object__page_id, promoted_object__pixel_id, targeting__age_min, targeting__age_max, load_id FROM (
    SELECT *, row_number() OVER (PARTITION BY tenant_id, id ORDER BY page_no DESC, pos DESC) AS rn FROM (
        SELECT tenant_id, load_id, page_no, pos,
           TRY_CAST(json_extract_string(r, '$.id') AS BIGINT) AS id,
           json_extract_string(r, '$.name') AS name,
           json_extract_string(r, '$.effective_status') AS effective_status,
           TRY_CAST(json_extract_string(r, '$.campaign_id') AS BIGINT) AS campaign_id,
           TRY_CAST(json_extract_string(r, '$.daily_budget') AS BIGINT) AS daily_budget,
           TRY_CAST(json_extract_string(r, '$.lifetime_budget') AS BIGINT) AS lifetime_budget,
           json_extract_string(r, '$.billing_event') AS billing_event,
           TRY_CAST(json_extract_string(r, '$.bid_amount') AS BIGINT) AS bid_amount,
           json_extract_string(r, '$.promoted_object.page_id') AS promoted_object__page_id,
           json_extract_string(r, '$.promoted_object.pixel_id') AS promoted_object__pixel_id,
           TRY_CAST(json_extract_string(r, '$.targeting.age_min') AS INTEGER) AS targeting__age_min,
           TRY_CAST(json_extract_string(r, '$.targeting.age_max') AS INTEGER) AS targeting__age_max
        FROM (
            SELECT tenant_id, load_id, page_no, pos, json_extract(body, '$.data[' || pos || ']') AS r
            FROM (SELECT *, unnest(range(CAST(json_array_length(body, '$.data') AS BIGINT))) AS pos FROM (
                SELECT * FROM (
                    SELECT p.*, row_number() OVER (PARTITION BY p.tenant_id, p.resource, p.load_id, p.page_no
                                                   ORDER BY valid DESC, landed_at DESC) AS prn
                    FROM (SELECT *, coalesce(json_valid(body) AND json_type(body) = 'OBJECT'
                                             AND json_type(body, '$.data') = 'ARRAY', false) AS valid
                          FROM api_pages WHERE resource = 'ad_sets') p
                    JOIN (SELECT tenant_id, max(load_id) AS load_id FROM api_pages
                          WHERE resource IN ('campaigns', 'ad_sets', 'ads', 'ad_creatives', 'leads') GROUP BY ALL) l
                      ON p.tenant_id = l.tenant_id AND p.load_id = l.load_id
                ) WHERE prn = 1 AND valid
            ))
        )
    ) WHERE id IS NOT NULL
) WHERE rn = 1
)
SELECT * EXCLUDE (load_id) FROM s

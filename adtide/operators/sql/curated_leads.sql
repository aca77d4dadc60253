-- Current leads (typed, answers nested) of ads in the tenant's current ads snapshot.
WITH leads AS (
SELECT * EXCLUDE (rn, page_no, pos) FROM (
    SELECT *, row_number() OVER (PARTITION BY tenant_id, id ORDER BY page_no DESC, pos DESC) AS rn FROM (
        SELECT tenant_id, page_no, pos,
               TRY_CAST(json_extract_string(r, '$.id') AS BIGINT) AS id,
               try_strptime(json_extract_string(r, '$.created_time'), '%Y-%m-%dT%H:%M:%S%z') AS created_time,
               TRY_CAST(json_extract_string(r, '$.ad_id') AS BIGINT) AS ad_id,
               json_extract_string(r, '$.ad_name') AS ad_name,
               TRY_CAST(json_extract_string(r, '$.adset_id') AS BIGINT) AS adset_id,
               json_extract_string(r, '$.adset_name') AS adset_name,
               TRY_CAST(json_extract_string(r, '$.campaign_id') AS BIGINT) AS campaign_id,
               json_extract_string(r, '$.campaign_name') AS campaign_name,
               TRY_CAST(json_extract_string(r, '$.form_id') AS BIGINT) AS form_id,
               from_json(json_extract(r, '$.field_data'), '[{"name": "VARCHAR", "values": ["VARCHAR"]}]') AS field_data,
               load_id
        FROM (
            SELECT tenant_id, load_id, page_no, pos, json_extract(body, '$.data[' || pos || ']') AS r
            FROM (SELECT *, unnest(range(CAST(json_array_length(body, '$.data') AS BIGINT))) AS pos FROM (
                SELECT * FROM (
                    SELECT p.*, row_number() OVER (PARTITION BY p.tenant_id, p.resource, p.load_id, p.page_no
                                                   ORDER BY valid DESC, landed_at DESC) AS prn
                    FROM (SELECT *, coalesce(json_valid(body) AND json_type(body) = 'OBJECT'
                                             AND json_type(body, '$.data') = 'ARRAY', false) AS valid
                          FROM api_pages WHERE resource = 'leads') p
                    JOIN (SELECT tenant_id, max(load_id) AS load_id FROM api_pages
                          WHERE resource IN ('campaigns', 'ad_sets', 'ads', 'ad_creatives', 'leads') GROUP BY ALL) l
                      ON p.tenant_id = l.tenant_id AND p.load_id = l.load_id
                ) WHERE prn = 1 AND valid
            ))
        )
    ) WHERE id IS NOT NULL
) WHERE rn = 1
),
ads AS (
SELECT * EXCLUDE (rn, page_no, pos) FROM (
    SELECT *, row_number() OVER (PARTITION BY tenant_id, id ORDER BY page_no DESC, pos DESC) AS rn FROM (
        SELECT tenant_id, page_no, pos,
               TRY_CAST(json_extract_string(r, '$.id') AS BIGINT) AS id,
               load_id
        FROM (
            SELECT tenant_id, load_id, page_no, pos, json_extract(body, '$.data[' || pos || ']') AS r
            FROM (SELECT *, unnest(range(CAST(json_array_length(body, '$.data') AS BIGINT))) AS pos FROM (
                SELECT * FROM (
                    SELECT p.*, row_number() OVER (PARTITION BY p.tenant_id, p.resource, p.load_id, p.page_no
                                                   ORDER BY valid DESC, landed_at DESC) AS prn
                    FROM (SELECT *, coalesce(json_valid(body) AND json_type(body) = 'OBJECT'
                                             AND json_type(body, '$.data') = 'ARRAY', false) AS valid
                          FROM api_pages WHERE resource = 'ads') p
                    JOIN (SELECT tenant_id, max(load_id) AS load_id FROM api_pages
                          WHERE resource IN ('campaigns', 'ad_sets', 'ads', 'ad_creatives', 'leads') GROUP BY ALL) l
                      ON p.tenant_id = l.tenant_id AND p.load_id = l.load_id
                ) WHERE prn = 1 AND valid
            ))
        )
    ) WHERE id IS NOT NULL
) WHERE rn = 1
)
SELECT l.tenant_id, l.id, l.created_time, l.ad_id, l.ad_name, l.adset_id, l.adset_name, l.campaign_id,
       l.campaign_name, l.form_id, l.field_data, l.load_id
FROM leads l WHERE EXISTS (SELECT 1 FROM ads a WHERE a.tenant_id = l.tenant_id AND a.id = l.ad_id)

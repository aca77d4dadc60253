-- One row per current lead, form field and answer value, with both positions.
WITH leads AS (
SELECT l.* FROM (
SELECT tenant_id, id, created_time, ad_id, campaign_id, form_id, field_data, load_id FROM (
    SELECT *, row_number() OVER (PARTITION BY tenant_id, id ORDER BY page_no DESC, pos DESC) AS rn FROM (
        SELECT tenant_id, load_id, page_no, pos,
           TRY_CAST(json_extract_string(r, '$.id') AS BIGINT) AS id,
           try_strptime(json_extract_string(r, '$.created_time'), '%Y-%m-%dT%H:%M:%S%z') AS created_time,
           TRY_CAST(json_extract_string(r, '$.ad_id') AS BIGINT) AS ad_id,
           TRY_CAST(json_extract_string(r, '$.campaign_id') AS BIGINT) AS campaign_id,
           TRY_CAST(json_extract_string(r, '$.form_id') AS BIGINT) AS form_id,
           json_extract(r, '$.field_data') AS field_data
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
) l WHERE EXISTS (SELECT 1 FROM (SELECT tenant_id, id, load_id FROM (
    SELECT *, row_number() OVER (PARTITION BY tenant_id, id ORDER BY page_no DESC, pos DESC) AS rn FROM (
        SELECT tenant_id, load_id, page_no, pos,
           TRY_CAST(json_extract_string(r, '$.id') AS BIGINT) AS id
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
) WHERE rn = 1) a WHERE a.tenant_id = l.tenant_id AND a.id = l.ad_id)
),
f AS (
    SELECT tenant_id, id AS lead_id, fp AS field_pos, json_extract(field_data, '$[' || fp || ']') AS fd
    FROM (SELECT *, unnest(range(CAST(coalesce(json_array_length(field_data), 0) AS BIGINT))) AS fp FROM leads)
),
v AS (
    SELECT tenant_id, lead_id, field_pos, json_extract_string(fd, '$.name') AS field_name, fd,
           unnest(range(CAST(coalesce(json_array_length(fd, '$.values'), 0) AS BIGINT))) AS vp
    FROM f
)
SELECT tenant_id, lead_id, CAST(field_pos AS INTEGER) AS field_pos, field_name, CAST(vp AS INTEGER) AS value_pos,
       json_extract_string(fd, '$.values[' || vp || ']') AS value
FROM v

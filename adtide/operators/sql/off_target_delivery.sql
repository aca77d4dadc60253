-- Distinct impressions in countries outside the ad set's non-empty targeted country list.
WITH s AS (
SELECT tenant_id, id, countries, load_id FROM (
    SELECT *, row_number() OVER (PARTITION BY tenant_id, id ORDER BY page_no DESC, pos DESC) AS rn FROM (
        SELECT tenant_id, load_id, page_no, pos,
           TRY_CAST(json_extract_string(r, '$.id') AS BIGINT) AS id,
           json_extract(r, '$.targeting.geo_locations.countries') AS countries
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
),
t AS (SELECT tenant_id, id AS adset_id, CAST(countries AS VARCHAR[]) AS countries FROM s
      WHERE json_array_length(countries) > 0),
ev AS (SELECT DISTINCT event_id, tenant_id, adset_id, country, spend FROM delivery_events WHERE event_type = 'impression')
SELECT ev.tenant_id, ev.adset_id, ev.country, CAST(count(*) AS BIGINT) AS impressions,
       CAST(sum(ev.spend) AS DECIMAL(28,6)) AS spend
FROM ev JOIN t ON t.tenant_id = ev.tenant_id AND t.adset_id = ev.adset_id
WHERE NOT coalesce(list_contains(t.countries, ev.country), false)
GROUP BY ALL

-- Daily campaign spend against the daily budget (minor units, 100 per currency unit).
WITH fact AS (
WITH pg AS (
    SELECT *, coalesce(json_valid(body) AND json_type(body) = 'OBJECT' AND json_type(body, '$.data') = 'ARRAY', false) AS valid
    FROM api_pages WHERE resource = 'insights'
),
used AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY tenant_id, resource, load_id, page_no ORDER BY valid DESC, landed_at DESC) AS rn
        FROM pg
    ) WHERE rn = 1 AND valid
),
recs AS (
    SELECT tenant_id, load_id, page_no, request, pos, json_extract(body, '$.data[' || pos || ']') AS r
    FROM (SELECT *, unnest(range(CAST(json_array_length(body, '$.data') AS BIGINT))) AS pos FROM used)
),
raw AS (
    SELECT tenant_id, load_id, page_no, pos,
           TRY_CAST(strptime(json_extract_string(request, '$.since'), '%Y-%m-%d') AS DATE) AS since,
           TRY_CAST(strptime(json_extract_string(request, '$.until'), '%Y-%m-%d') AS DATE) AS until,
           json_extract_string(r, '$.campaign_id') AS s_campaign_id, json_extract_string(r, '$.adset_id') AS s_adset_id,
           json_extract_string(r, '$.ad_id') AS s_ad_id, json_extract_string(r, '$.date_start') AS s_date_start,
           json_extract_string(r, '$.date_stop') AS s_date_stop, json_extract_string(r, '$.reach') AS s_reach,
           json_extract_string(r, '$.impressions') AS s_impressions, json_extract_string(r, '$.frequency') AS s_frequency,
           json_extract_string(r, '$.clicks') AS s_clicks, json_extract_string(r, '$.unique_clicks') AS s_unique_clicks,
           json_extract_string(r, '$.ctr') AS s_ctr, json_extract_string(r, '$.unique_ctr') AS s_unique_ctr,
           json_extract_string(r, '$.cpc') AS s_cpc, json_extract_string(r, '$.cpm') AS s_cpm,
           json_extract_string(r, '$.cpp') AS s_cpp, json_extract_string(r, '$.spend') AS s_spend,
           json_extract_string(r, '$.inline_link_clicks') AS s_inline_link_clicks,
           list_transform(from_json(json_extract(r, '$.actions'), '[{"action_type": "VARCHAR", "value": "VARCHAR", "1d_click": "VARCHAR", "7d_click": "VARCHAR", "28d_click": "VARCHAR", "1d_view": "VARCHAR", "7d_view": "VARCHAR", "28d_view": "VARCHAR"}]'), lambda x: {'action_type': x.action_type, 'value': TRY_CAST(x.value AS DECIMAL(18,6)), '1d_click': TRY_CAST(x."1d_click" AS DECIMAL(18,6)), '7d_click': TRY_CAST(x."7d_click" AS DECIMAL(18,6)), '28d_click': TRY_CAST(x."28d_click" AS DECIMAL(18,6)), '1d_view': TRY_CAST(x."1d_view" AS DECIMAL(18,6)), '7d_view': TRY_CAST(x."7d_view" AS DECIMAL(18,6)), '28d_view': TRY_CAST(x."28d_view" AS DECIMAL(18,6))}) AS actions,
           list_transform(from_json(json_extract(r, '$.action_values'), '[{"action_type": "VARCHAR", "value": "VARCHAR", "1d_click": "VARCHAR", "7d_click": "VARCHAR", "28d_click": "VARCHAR", "1d_view": "VARCHAR", "7d_view": "VARCHAR", "28d_view": "VARCHAR"}]'), lambda x: {'action_type': x.action_type, 'value': TRY_CAST(x.value AS DECIMAL(18,6)), '1d_click': TRY_CAST(x."1d_click" AS DECIMAL(18,6)), '7d_click': TRY_CAST(x."7d_click" AS DECIMAL(18,6)), '28d_click': TRY_CAST(x."28d_click" AS DECIMAL(18,6)), '1d_view': TRY_CAST(x."1d_view" AS DECIMAL(18,6)), '7d_view': TRY_CAST(x."7d_view" AS DECIMAL(18,6)), '28d_view': TRY_CAST(x."28d_view" AS DECIMAL(18,6))}) AS action_values,
           list_transform(from_json(json_extract(r, '$.cost_per_action_type'), '[{"action_type": "VARCHAR", "value": "VARCHAR", "1d_click": "VARCHAR", "7d_click": "VARCHAR", "28d_click": "VARCHAR", "1d_view": "VARCHAR", "7d_view": "VARCHAR", "28d_view": "VARCHAR"}]'), lambda x: {'action_type': x.action_type, 'value': TRY_CAST(x.value AS DECIMAL(18,6)), '1d_click': TRY_CAST(x."1d_click" AS DECIMAL(18,6)), '7d_click': TRY_CAST(x."7d_click" AS DECIMAL(18,6)), '28d_click': TRY_CAST(x."28d_click" AS DECIMAL(18,6)), '1d_view': TRY_CAST(x."1d_view" AS DECIMAL(18,6)), '7d_view': TRY_CAST(x."7d_view" AS DECIMAL(18,6)), '28d_view': TRY_CAST(x."28d_view" AS DECIMAL(18,6))}) AS cost_per_action_type,
           list_transform(from_json(json_extract(r, '$.website_ctr'), '[{"action_type": "VARCHAR", "value": "VARCHAR", "1d_click": "VARCHAR", "7d_click": "VARCHAR", "28d_click": "VARCHAR", "1d_view": "VARCHAR", "7d_view": "VARCHAR", "28d_view": "VARCHAR"}]'), lambda x: {'action_type': x.action_type, 'value': TRY_CAST(x.value AS DECIMAL(18,6)), '1d_click': TRY_CAST(x."1d_click" AS DECIMAL(18,6)), '7d_click': TRY_CAST(x."7d_click" AS DECIMAL(18,6)), '28d_click': TRY_CAST(x."28d_click" AS DECIMAL(18,6)), '1d_view': TRY_CAST(x."1d_view" AS DECIMAL(18,6)), '7d_view': TRY_CAST(x."7d_view" AS DECIMAL(18,6)), '28d_view': TRY_CAST(x."28d_view" AS DECIMAL(18,6))}) AS website_ctr
    FROM recs
),
typed AS (
    SELECT *,
           TRY_CAST(s_campaign_id AS BIGINT) AS campaign_id, TRY_CAST(s_adset_id AS BIGINT) AS adset_id,
           TRY_CAST(s_ad_id AS BIGINT) AS ad_id,
           TRY_CAST(try_strptime(s_date_start, '%Y-%m-%d') AS DATE) AS date_start,
           TRY_CAST(try_strptime(s_date_stop, '%Y-%m-%d') AS DATE) AS date_stop,
           TRY_CAST(s_reach AS BIGINT) AS reach, TRY_CAST(s_impressions AS BIGINT) AS impressions,
           TRY_CAST(s_frequency AS DECIMAL(18,6)) AS frequency, TRY_CAST(s_clicks AS BIGINT) AS clicks,
           TRY_CAST(s_unique_clicks AS BIGINT) AS unique_clicks, TRY_CAST(s_ctr AS DECIMAL(18,6)) AS ctr,
           TRY_CAST(s_unique_ctr AS DECIMAL(18,6)) AS unique_ctr, TRY_CAST(s_cpc AS DECIMAL(18,6)) AS cpc,
           TRY_CAST(s_cpm AS DECIMAL(18,6)) AS cpm, TRY_CAST(s_cpp AS DECIMAL(18,6)) AS cpp,
           TRY_CAST(s_spend AS DECIMAL(18,6)) AS spend, TRY_CAST(s_inline_link_clicks AS BIGINT) AS inline_link_clicks
    FROM raw
),
valid AS (
    SELECT * FROM typed
    WHERE s_date_start IS NOT NULL
      AND NOT (s_campaign_id IS NOT NULL AND campaign_id IS NULL) AND NOT (s_adset_id IS NOT NULL AND adset_id IS NULL)
      AND NOT (s_ad_id IS NOT NULL AND ad_id IS NULL) AND date_start IS NOT NULL
      AND NOT (s_date_stop IS NOT NULL AND date_stop IS NULL) AND NOT (s_reach IS NOT NULL AND reach IS NULL)
      AND NOT (s_impressions IS NOT NULL AND impressions IS NULL) AND NOT (s_frequency IS NOT NULL AND frequency IS NULL)
      AND NOT (s_clicks IS NOT NULL AND clicks IS NULL) AND NOT (s_unique_clicks IS NOT NULL AND unique_clicks IS NULL)
      AND NOT (s_ctr IS NOT NULL AND ctr IS NULL) AND NOT (s_unique_ctr IS NOT NULL AND unique_ctr IS NULL)
      AND NOT (s_cpc IS NOT NULL AND cpc IS NULL) AND NOT (s_cpm IS NOT NULL AND cpm IS NULL)
      AND NOT (s_cpp IS NOT NULL AND cpp IS NULL) AND NOT (s_spend IS NOT NULL AND spend IS NULL)
      AND NOT (s_inline_link_clicks IS NOT NULL AND inline_link_clicks IS NULL)
      AND NOT (since IS NOT NULL AND date_start < since) AND NOT (until IS NOT NULL AND date_start > until)
)
SELECT tenant_id, campaign_id, adset_id, ad_id, date_start, date_stop, reach, impressions, frequency, clicks,
       unique_clicks, ctr, unique_ctr, cpc, cpm, cpp, spend, actions, action_values, cost_per_action_type,
       website_ctr, inline_link_clicks, load_id
FROM (
    SELECT *, row_number() OVER (PARTITION BY tenant_id, campaign_id, adset_id, ad_id, date_start
                                 ORDER BY load_id DESC, page_no DESC, pos DESC) AS rn
    FROM valid
) WHERE rn = 1
),
cd AS (
    SELECT tenant_id, campaign_id, date_start, CAST(sum(spend) AS DECIMAL(28,6)) AS spend_total
    FROM fact WHERE campaign_id IS NOT NULL GROUP BY ALL
),
c AS (
SELECT tenant_id, id, daily_budget, load_id FROM (
    SELECT *, row_number() OVER (PARTITION BY tenant_id, id ORDER BY page_no DESC, pos DESC) AS rn FROM (
        SELECT tenant_id, load_id, page_no, pos,
           TRY_CAST(json_extract_string(r, '$.id') AS BIGINT) AS id,
           TRY_CAST(json_extract_string(r, '$.daily_budget') AS BIGINT) AS daily_budget
        FROM (
            SELECT tenant_id, load_id, page_no, pos, json_extract(body, '$.data[' || pos || ']') AS r
            FROM (SELECT *, unnest(range(CAST(json_array_length(body, '$.data') AS BIGINT))) AS pos FROM (
                SELECT * FROM (
                    SELECT p.*, row_number() OVER (PARTITION BY p.tenant_id, p.resource, p.load_id, p.page_no
                                                   ORDER BY valid DESC, landed_at DESC) AS prn
                    FROM (SELECT *, coalesce(json_valid(body) AND json_type(body) = 'OBJECT'
                                             AND json_type(body, '$.data') = 'ARRAY', false) AS valid
                          FROM api_pages WHERE resource = 'campaigns') p
                    JOIN (SELECT tenant_id, max(load_id) AS load_id FROM api_pages
                          WHERE resource IN ('campaigns', 'ad_sets', 'ads', 'ad_creatives', 'leads') GROUP BY ALL) l
                      ON p.tenant_id = l.tenant_id AND p.load_id = l.load_id
                ) WHERE prn = 1 AND valid
            ))
        )
    ) WHERE id IS NOT NULL
) WHERE rn = 1
)
SELECT cd.tenant_id, cd.campaign_id, cd.date_start, cd.spend_total AS spend,
       CAST(CAST(c.daily_budget AS DECIMAL(38,6)) / 100 AS DECIMAL(28,6)) AS budget,
       CAST(CAST(CASE WHEN (CAST(c.daily_budget AS HUGEINT) * 10000) <> 0 THEN sign(CAST(cd.spend_total * 1000000 AS HUGEINT)) * sign(CAST(c.daily_budget AS HUGEINT) * 10000) * ((2 * abs(CAST(cd.spend_total * 1000000 AS HUGEINT)) * 10000 + abs(CAST(c.daily_budget AS HUGEINT) * 10000)) // (2 * abs(CAST(c.daily_budget AS HUGEINT) * 10000))) END AS DECIMAL(38,0)) * 0.0001 AS DECIMAL(28,4)) AS pacing
FROM cd JOIN c ON c.tenant_id = cd.tenant_id AND c.id = cd.campaign_id WHERE c.daily_budget IS NOT NULL

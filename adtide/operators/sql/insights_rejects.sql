-- Landed insights records that cannot enter a fact: the first failing column and why.
WITH pg AS (
    SELECT *, coalesce(json_valid(body) AND json_type(body) = 'OBJECT' AND json_type(body, '$.data') = 'ARRAY', false) AS valid
    FROM api_pages WHERE resource IN ('insights', 'insights_country')
),
used AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY tenant_id, resource, load_id, page_no ORDER BY valid DESC, landed_at DESC) AS rn
        FROM pg
    ) WHERE rn = 1 AND valid
),
recs AS (
    SELECT tenant_id, resource, load_id, page_no, request, pos, json_extract(body, '$.data[' || pos || ']') AS r
    FROM (SELECT *, unnest(range(CAST(json_array_length(body, '$.data') AS BIGINT))) AS pos FROM used)
),
raw AS (
    SELECT tenant_id, resource, load_id, page_no, pos,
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
judged AS (
    SELECT tenant_id, resource, load_id, page_no, CAST(pos AS INTEGER) AS position,
           CASE WHEN s_date_start IS NULL THEN 'date_start'
                WHEN s_campaign_id IS NOT NULL AND campaign_id IS NULL THEN 'campaign_id'
                WHEN s_adset_id IS NOT NULL AND adset_id IS NULL THEN 'adset_id'
                WHEN s_ad_id IS NOT NULL AND ad_id IS NULL THEN 'ad_id'
                WHEN s_date_start IS NOT NULL AND date_start IS NULL THEN 'date_start'
                WHEN s_date_stop IS NOT NULL AND date_stop IS NULL THEN 'date_stop'
                WHEN s_reach IS NOT NULL AND reach IS NULL THEN 'reach'
                WHEN s_impressions IS NOT NULL AND impressions IS NULL THEN 'impressions'
                WHEN s_frequency IS NOT NULL AND frequency IS NULL THEN 'frequency'
                WHEN s_clicks IS NOT NULL AND clicks IS NULL THEN 'clicks'
                WHEN s_unique_clicks IS NOT NULL AND unique_clicks IS NULL THEN 'unique_clicks'
                WHEN s_ctr IS NOT NULL AND ctr IS NULL THEN 'ctr'
                WHEN s_unique_ctr IS NOT NULL AND unique_ctr IS NULL THEN 'unique_ctr'
                WHEN s_cpc IS NOT NULL AND cpc IS NULL THEN 'cpc'
                WHEN s_cpm IS NOT NULL AND cpm IS NULL THEN 'cpm'
                WHEN s_cpp IS NOT NULL AND cpp IS NULL THEN 'cpp'
                WHEN s_spend IS NOT NULL AND spend IS NULL THEN 'spend'
                WHEN s_inline_link_clicks IS NOT NULL AND inline_link_clicks IS NULL THEN 'inline_link_clicks'
                WHEN (since IS NOT NULL AND date_start < since) OR (until IS NOT NULL AND date_start > until) THEN 'date_start' END AS failed_column,
           CASE WHEN s_date_start IS NULL THEN 'missing'
                WHEN s_campaign_id IS NOT NULL AND campaign_id IS NULL THEN 'bad_value'
                WHEN s_adset_id IS NOT NULL AND adset_id IS NULL THEN 'bad_value'
                WHEN s_ad_id IS NOT NULL AND ad_id IS NULL THEN 'bad_value'
                WHEN s_date_start IS NOT NULL AND date_start IS NULL THEN 'bad_value'
                WHEN s_date_stop IS NOT NULL AND date_stop IS NULL THEN 'bad_value'
                WHEN s_reach IS NOT NULL AND reach IS NULL THEN 'bad_value'
                WHEN s_impressions IS NOT NULL AND impressions IS NULL THEN 'bad_value'
                WHEN s_frequency IS NOT NULL AND frequency IS NULL THEN 'bad_value'
                WHEN s_clicks IS NOT NULL AND clicks IS NULL THEN 'bad_value'
                WHEN s_unique_clicks IS NOT NULL AND unique_clicks IS NULL THEN 'bad_value'
                WHEN s_ctr IS NOT NULL AND ctr IS NULL THEN 'bad_value'
                WHEN s_unique_ctr IS NOT NULL AND unique_ctr IS NULL THEN 'bad_value'
                WHEN s_cpc IS NOT NULL AND cpc IS NULL THEN 'bad_value'
                WHEN s_cpm IS NOT NULL AND cpm IS NULL THEN 'bad_value'
                WHEN s_cpp IS NOT NULL AND cpp IS NULL THEN 'bad_value'
                WHEN s_spend IS NOT NULL AND spend IS NULL THEN 'bad_value'
                WHEN s_inline_link_clicks IS NOT NULL AND inline_link_clicks IS NULL THEN 'bad_value'
                WHEN (since IS NOT NULL AND date_start < since) OR (until IS NOT NULL AND date_start > until) THEN 'outside_window' END AS reason,
           CASE WHEN s_date_start IS NULL THEN NULL
                WHEN s_campaign_id IS NOT NULL AND campaign_id IS NULL THEN s_campaign_id
                WHEN s_adset_id IS NOT NULL AND adset_id IS NULL THEN s_adset_id
                WHEN s_ad_id IS NOT NULL AND ad_id IS NULL THEN s_ad_id
                WHEN s_date_start IS NOT NULL AND date_start IS NULL THEN s_date_start
                WHEN s_date_stop IS NOT NULL AND date_stop IS NULL THEN s_date_stop
                WHEN s_reach IS NOT NULL AND reach IS NULL THEN s_reach
                WHEN s_impressions IS NOT NULL AND impressions IS NULL THEN s_impressions
                WHEN s_frequency IS NOT NULL AND frequency IS NULL THEN s_frequency
                WHEN s_clicks IS NOT NULL AND clicks IS NULL THEN s_clicks
                WHEN s_unique_clicks IS NOT NULL AND unique_clicks IS NULL THEN s_unique_clicks
                WHEN s_ctr IS NOT NULL AND ctr IS NULL THEN s_ctr
                WHEN s_unique_ctr IS NOT NULL AND unique_ctr IS NULL THEN s_unique_ctr
                WHEN s_cpc IS NOT NULL AND cpc IS NULL THEN s_cpc
                WHEN s_cpm IS NOT NULL AND cpm IS NULL THEN s_cpm
                WHEN s_cpp IS NOT NULL AND cpp IS NULL THEN s_cpp
                WHEN s_spend IS NOT NULL AND spend IS NULL THEN s_spend
                WHEN s_inline_link_clicks IS NOT NULL AND inline_link_clicks IS NULL THEN s_inline_link_clicks
                WHEN (since IS NOT NULL AND date_start < since) OR (until IS NOT NULL AND date_start > until) THEN s_date_start END AS raw_value
    FROM typed
)
SELECT * FROM judged WHERE reason IS NOT NULL

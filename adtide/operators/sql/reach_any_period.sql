-- Exact reach and frequency per level and object over one period.
WITH ev AS (
    SELECT DISTINCT event_id, tenant_id, account_id, campaign_id, adset_id, ad_id, person_id, event_type
    FROM delivery_events
    WHERE CAST(timezone('UTC', event_time) AS DATE) BETWEEN DATE '2026-08-10' AND DATE '2026-10-20'
),
lv AS (
    SELECT unnest(['account', 'campaign', 'adset', 'ad']) AS level, * FROM ev
),
g AS (
    SELECT level, tenant_id, account_id,
           CASE WHEN level <> 'account' THEN campaign_id END AS campaign_id,
           CASE WHEN level IN ('adset', 'ad') THEN adset_id END AS adset_id,
           CASE WHEN level = 'ad' THEN ad_id END AS ad_id,
           count(*) FILTER (WHERE event_type = 'impression') AS impressions,
           count(*) FILTER (WHERE event_type = 'click') AS clicks,
           count(DISTINCT person_id) FILTER (WHERE event_type = 'impression') AS reach,
           count(DISTINCT person_id) FILTER (WHERE event_type = 'click') AS unique_clicks
    FROM lv GROUP BY 1, 2, 3, 4, 5, 6
)
SELECT *, CAST(CAST(CASE WHEN reach > 0 THEN (2 * CAST(impressions AS HUGEINT) * 1000000 + reach) // (2 * reach) END AS DECIMAL(38,0)) * 0.000001 AS DECIMAL(18,6)) AS frequency
FROM g

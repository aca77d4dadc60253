-- Daily ad-level delivery report by age and gender from distinct events; ratios rounded half away from zero
-- with the integer formula (2*n*10^p + d) // (2*d), exact for n >= 0 and d > 0.
WITH ev AS (
    SELECT DISTINCT event_id, tenant_id, campaign_id, adset_id, ad_id,
           CAST(timezone('UTC', event_time) AS DATE) AS date_start,
           age, gender, person_id, event_type, spend
    FROM delivery_events
),
g AS (
    SELECT tenant_id, campaign_id, adset_id, ad_id, date_start, age, gender,
           CAST(count(*) FILTER (WHERE event_type = 'impression') AS BIGINT) AS impressions,
           CAST(count(*) FILTER (WHERE event_type = 'click') AS BIGINT) AS clicks,
           CAST(sum(spend) AS DECIMAL(28,6)) AS spend,
           CAST(count(DISTINCT person_id) FILTER (WHERE event_type = 'impression') AS BIGINT) AS reach,
           CAST(count(DISTINCT person_id) FILTER (WHERE event_type = 'click') AS BIGINT) AS unique_clicks
    FROM ev GROUP BY ALL
),
u AS (
    SELECT *, CAST(spend * 1000000 AS HUGEINT) AS s_u FROM g
)
SELECT tenant_id, campaign_id, adset_id, ad_id, date_start, date_start AS date_stop, age, gender,
       impressions, clicks, spend, reach, unique_clicks,
       CAST(CAST(CASE WHEN reach > 0 THEN (2 * CAST(impressions AS HUGEINT) * 1000000 + reach) // (2 * reach) END AS DECIMAL(38,0)) * 0.000001 AS DECIMAL(18,6)) AS frequency,
       CAST(CAST(CASE WHEN impressions > 0 THEN (2 * CAST(clicks AS HUGEINT) * 100000000 + impressions) // (2 * impressions) END AS DECIMAL(38,0)) * 0.000001 AS DECIMAL(18,6)) AS ctr,
       CAST(CAST(CASE WHEN reach > 0 THEN (2 * CAST(unique_clicks AS HUGEINT) * 100000000 + reach) // (2 * reach) END AS DECIMAL(38,0)) * 0.000001 AS DECIMAL(18,6)) AS unique_ctr,
       CAST(CAST(CASE WHEN clicks > 0 THEN (2 * s_u * 1000000 + CAST(clicks AS HUGEINT) * 1000000) // (2 * CAST(clicks AS HUGEINT) * 1000000) END AS DECIMAL(38,0)) * 0.000001 AS DECIMAL(18,6)) AS cpc,
       CAST(CAST(CASE WHEN impressions > 0 THEN (2 * s_u * 1000000000 + CAST(impressions AS HUGEINT) * 1000000) // (2 * CAST(impressions AS HUGEINT) * 1000000) END AS DECIMAL(38,0)) * 0.000001 AS DECIMAL(18,6)) AS cpm,
       CAST(CAST(CASE WHEN reach > 0 THEN (2 * s_u * 1000000000 + CAST(reach AS HUGEINT) * 1000000) // (2 * CAST(reach AS HUGEINT) * 1000000) END AS DECIMAL(38,0)) * 0.000001 AS DECIMAL(18,6)) AS cpp
FROM u

-- Per ad, day and action type: actions, value, cost per action from the ad-day's spend, and
-- website CTR for link clicks; ratios rounded half away from zero to 6 places.
WITH ev AS (
    SELECT DISTINCT event_id, tenant_id, campaign_id, adset_id, ad_id,
           CAST(timezone('UTC', event_time) AS DATE) AS date_start, event_type, action_type, action_value, spend
    FROM delivery_events
),
day AS (
    SELECT tenant_id, campaign_id, adset_id, ad_id, date_start,
           sum(spend) AS day_spend, count(*) FILTER (WHERE event_type = 'impression') AS day_imps
    FROM ev GROUP BY ALL
),
act AS (
    SELECT tenant_id, campaign_id, adset_id, ad_id, date_start, action_type,
           CAST(count(*) AS BIGINT) AS actions, CAST(sum(action_value) AS DECIMAL(28,6)) AS action_value
    FROM ev WHERE action_type IS NOT NULL GROUP BY ALL
)
SELECT a.tenant_id, a.campaign_id, a.adset_id, a.ad_id, a.date_start, a.action_type, a.actions, a.action_value,
       CAST(CAST(CASE WHEN d.day_spend IS NOT NULL THEN
            (2 * CAST(d.day_spend * 1000000 AS HUGEINT) * 1000000 + CAST(a.actions AS HUGEINT) * 1000000) // (2 * CAST(a.actions AS HUGEINT) * 1000000)
            END AS DECIMAL(38,0)) * 0.000001 AS DECIMAL(18,6)) AS cost_per_action,
       CAST(CAST(CASE WHEN a.action_type = 'link_click' AND d.day_imps > 0 THEN
            (2 * CAST(a.actions AS HUGEINT) * 100000000 + d.day_imps) // (2 * d.day_imps)
            END AS DECIMAL(38,0)) * 0.000001 AS DECIMAL(18,6)) AS website_ctr
FROM act a JOIN day d
  ON a.tenant_id = d.tenant_id AND a.campaign_id = d.campaign_id AND a.adset_id = d.adset_id
 AND a.ad_id = d.ad_id AND a.date_start = d.date_start

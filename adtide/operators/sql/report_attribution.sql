-- Conversions per ad, day and action type, and those whose latest earlier touch of a kind
-- (same person and ad, strictly earlier) lies at most N*24 hours before; brute force.
WITH ev AS (
    SELECT DISTINCT event_id, tenant_id, campaign_id, adset_id, ad_id, person_id, event_time, event_type, action_type
    FROM delivery_events
),
conv AS (SELECT * FROM ev WHERE event_type = 'conversion'),
touch AS (SELECT tenant_id, ad_id, person_id, event_time, event_type FROM ev WHERE event_type IN ('click', 'impression')),
latest AS (
    SELECT c.event_id,
           max(t.event_time) FILTER (WHERE t.event_type = 'click') AS last_click,
           max(t.event_time) FILTER (WHERE t.event_type = 'impression') AS last_view
    FROM conv c JOIN touch t
      ON t.tenant_id = c.tenant_id AND t.ad_id = c.ad_id AND t.person_id = c.person_id AND t.event_time < c.event_time
    GROUP BY c.event_id
),
credit AS (
    SELECT c.*, epoch_us(c.event_time) - epoch_us(l.last_click) AS dc, epoch_us(c.event_time) - epoch_us(l.last_view) AS dv
    FROM conv c LEFT JOIN latest l ON c.event_id = l.event_id
)
SELECT tenant_id, campaign_id, adset_id, ad_id, CAST(timezone('UTC', event_time) AS DATE) AS date_start, action_type,
       CAST(count(*) AS BIGINT) AS conversions,
       CAST(count(*) FILTER (WHERE dc <= 1 * 86400000000) AS BIGINT) AS "1d_click",
       CAST(count(*) FILTER (WHERE dc <= 7 * 86400000000) AS BIGINT) AS "7d_click",
       CAST(count(*) FILTER (WHERE dc <= 28 * 86400000000) AS BIGINT) AS "28d_click",
       CAST(count(*) FILTER (WHERE dv <= 1 * 86400000000) AS BIGINT) AS "1d_view",
       CAST(count(*) FILTER (WHERE dv <= 7 * 86400000000) AS BIGINT) AS "7d_view",
       CAST(count(*) FILTER (WHERE dv <= 28 * 86400000000) AS BIGINT) AS "28d_view"
FROM credit GROUP BY ALL

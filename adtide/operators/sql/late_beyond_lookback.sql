-- Distinct event rows received at or after the start of UTC day (event day + 8), per ad and day.
WITH ev AS (
    SELECT DISTINCT event_id, tenant_id, campaign_id, adset_id, ad_id,
           CAST(timezone('UTC', event_time) AS DATE) AS date_start, received_at, event_type, spend
    FROM delivery_events
)
SELECT tenant_id, campaign_id, adset_id, ad_id, date_start,
       CAST(count(*) AS BIGINT) AS rows,
       CAST(count(*) FILTER (WHERE event_type = 'impression') AS BIGINT) AS impressions,
       CAST(count(*) FILTER (WHERE event_type = 'click') AS BIGINT) AS clicks,
       CAST(sum(spend) AS DECIMAL(28,6)) AS spend
FROM ev
WHERE timezone('UTC', received_at) >= CAST(date_start + 8 AS TIMESTAMP)
GROUP BY ALL

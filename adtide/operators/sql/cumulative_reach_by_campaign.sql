-- Running distinct reach per campaign and day, computed by brute force over earlier days.
WITH ev AS (
    SELECT DISTINCT event_id, tenant_id, campaign_id, CAST(timezone('UTC', event_time) AS DATE) AS d, person_id
    FROM delivery_events WHERE event_type = 'impression'
),
days AS (SELECT DISTINCT tenant_id, campaign_id, d FROM ev),
c AS (
    SELECT x.tenant_id, x.campaign_id, x.d AS date_start,
           CAST(count(DISTINCT e.person_id) AS BIGINT) AS cumulative_reach,
           CAST(count(*) AS BIGINT) AS cumulative_impressions
    FROM days x JOIN ev e ON e.tenant_id = x.tenant_id AND e.campaign_id = x.campaign_id AND e.d <= x.d
    GROUP BY ALL
)
SELECT tenant_id, campaign_id, date_start, cumulative_reach,
       CAST(cumulative_reach - coalesce(lag(cumulative_reach) OVER (PARTITION BY tenant_id, campaign_id ORDER BY date_start), 0) AS BIGINT) AS new_people,
       cumulative_impressions
FROM c

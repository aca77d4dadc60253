-- Smallest number of days that covers 95% of a tenant's late events.
WITH late AS (
    SELECT DISTINCT event_id, tenant_id,
           date_diff('day', CAST(timezone('UTC', event_time) AS DATE), CAST(timezone('UTC', received_at) AS DATE)) AS delay
    FROM delivery_events
),
n AS (SELECT tenant_id, delay, count(*) AS events FROM late WHERE delay >= 1 GROUP BY ALL),
c AS (
    SELECT tenant_id, delay, sum(events) OVER (PARTITION BY tenant_id ORDER BY delay) AS covered,
           sum(events) OVER (PARTITION BY tenant_id) AS total
    FROM n
),
l AS (
    SELECT tenant_id, any_value(total) AS total, min(delay) FILTER (WHERE 100 * covered >= 95 * total) AS lag_days,
           max(total - covered) FILTER (WHERE 100 * covered >= 95 * total) AS missed
    FROM c GROUP BY tenant_id
)
SELECT t.tenant_id, CAST(coalesce(total, 0) AS BIGINT) AS late_events, CAST(coalesce(lag_days, 7) AS INTEGER) AS lag_days,
       CAST(coalesce(missed, 0) AS BIGINT) AS missed_events
FROM tenants t LEFT JOIN l USING (tenant_id)

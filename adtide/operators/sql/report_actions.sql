-- Action counts and values per ad, day, action type, target and destination.
WITH ev AS (
    SELECT DISTINCT event_id, tenant_id, campaign_id, adset_id, ad_id,
           CAST(timezone('UTC', event_time) AS DATE) AS date_start,
           action_type, action_target_id, action_destination, action_value
    FROM delivery_events
)
SELECT tenant_id, campaign_id, adset_id, ad_id, date_start, action_type, action_target_id, action_destination,
       CAST(count(*) AS BIGINT) AS actions, CAST(sum(action_value) AS DECIMAL(28,6)) AS action_value
FROM ev WHERE action_type IS NOT NULL
GROUP BY ALL

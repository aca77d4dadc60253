-- People per campaign by impressions received (1..9, and 10 for ten or more).
WITH ev AS (
    SELECT DISTINCT event_id, tenant_id, campaign_id, person_id
    FROM delivery_events WHERE event_type = 'impression' AND person_id IS NOT NULL
),
k AS (SELECT tenant_id, campaign_id, person_id, count(*) AS k FROM ev GROUP BY ALL)
SELECT tenant_id, campaign_id, CAST(least(k, 10) AS INTEGER) AS bucket,
       CAST(count(*) AS BIGINT) AS people, CAST(sum(k) AS BIGINT) AS impressions
FROM k GROUP BY ALL

-- People reached by both of two campaigns of a tenant.
WITH seen AS (
    SELECT DISTINCT tenant_id, campaign_id, person_id FROM delivery_events
    WHERE event_type = 'impression' AND person_id IS NOT NULL
),
reach AS (SELECT tenant_id, campaign_id, count(*) AS reach FROM seen GROUP BY ALL),
pairs AS (
    SELECT a.tenant_id, a.campaign_id AS campaign_a, b.campaign_id AS campaign_b, count(*) AS people_both
    FROM seen a JOIN seen b ON a.tenant_id = b.tenant_id AND a.person_id = b.person_id AND a.campaign_id < b.campaign_id
    GROUP BY ALL
)
SELECT p.tenant_id, campaign_a, campaign_b, a.reach AS reach_a, b.reach AS reach_b, people_both,
       CAST(CAST((2 * CAST(people_both AS HUGEINT) * 1000000 + least(a.reach, b.reach)) // (2 * least(a.reach, b.reach)) AS DECIMAL(38,0)) * 0.000001 AS DECIMAL(18,6)) AS overlap_share
FROM pairs p
JOIN reach a ON a.tenant_id = p.tenant_id AND a.campaign_id = campaign_a
JOIN reach b ON b.tenant_id = p.tenant_id AND b.campaign_id = campaign_b

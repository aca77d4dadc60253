-- Rows and the largest arrival lag (whole seconds, rounded down) per event day and lag bucket.
WITH ev AS (
    SELECT CAST(timezone('UTC', event_time) AS DATE) AS date_start,
           epoch_us(received_at) - epoch_us(event_time) AS lag_us
    FROM delivery_events
)
SELECT date_start,
       CASE WHEN lag_us < 0 THEN 'negative'
            WHEN lag_us < 3600000000 THEN 'under_1h'
            WHEN lag_us < 86400000000 THEN '1h_to_24h'
            WHEN lag_us < 7 * 86400000000 THEN '1d_to_7d'
            ELSE 'over_7d' END AS lag_bucket,
       CAST(count(*) AS BIGINT) AS rows,
       CAST(floor(max(lag_us) / 1000000.0) AS BIGINT) AS max_lag_seconds
FROM ev GROUP BY ALL

-- Latest-value table equal to one run over 2024-01-17 .. 2024-01-31.
SELECT driver_id, event_timestamp AT TIME ZONE 'UTC' AS event_timestamp, created AT TIME ZONE 'UTC' AS created,
       conv_rate, acc_rate, avg_daily_trips
FROM driver_stats
WHERE event_timestamp >= TIMESTAMPTZ '2024-01-17 00:00:00+00' AND event_timestamp <= TIMESTAMPTZ '2024-01-31 00:00:00+00'
QUALIFY row_number() OVER (PARTITION BY driver_id ORDER BY event_timestamp DESC, created DESC, conv_rate DESC NULLS LAST, acc_rate DESC NULLS LAST, avg_daily_trips DESC NULLS LAST) = 1

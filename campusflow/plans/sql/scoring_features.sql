-- Latest driver features within one day before 2024-01-31 for every requested driver.
WITH d AS (SELECT DISTINCT driver_id FROM driver_requests),
s AS (
  SELECT * FROM driver_stats
  WHERE event_timestamp >= TIMESTAMPTZ '2024-01-30 00:00:00+00' AND event_timestamp <= TIMESTAMPTZ '2024-01-31 00:00:00+00'
  QUALIFY row_number() OVER (PARTITION BY driver_id ORDER BY event_timestamp DESC, created DESC, conv_rate DESC NULLS LAST, acc_rate DESC NULLS LAST, avg_daily_trips DESC NULLS LAST) = 1
)
SELECT d.driver_id, TIMESTAMP '2024-01-31 00:00:00' AS event_timestamp, s.conv_rate, s.acc_rate, s.avg_daily_trips
FROM d LEFT JOIN s ON s.driver_id = d.driver_id

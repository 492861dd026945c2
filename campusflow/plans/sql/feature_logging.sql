-- Served rows of the first bundle with service name and log time.
WITH r AS (SELECT *, row_number() OVER () AS rid FROM driver_requests),
m AS (
  SELECT r.rid, s.conv_rate, s.acc_rate, s.avg_daily_trips,
         row_number() OVER (PARTITION BY r.rid ORDER BY s.event_timestamp DESC, s.created DESC,
                            s.conv_rate DESC NULLS LAST, s.acc_rate DESC NULLS LAST, s.avg_daily_trips DESC NULLS LAST) AS rn
  FROM r JOIN driver_stats s
    ON s.driver_id = r.driver_id
   AND s.event_timestamp <= r.event_timestamp AND s.event_timestamp >= r.event_timestamp - INTERVAL 1 DAY
),
hist AS (
  SELECT r.driver_id, r.event_timestamp AT TIME ZONE 'UTC' AS event_timestamp, r.label_driver_reported_satisfaction,
         r.val_to_add, r.val_to_add_2, m.conv_rate, m.acc_rate, m.avg_daily_trips
  FROM r LEFT JOIN m ON m.rid = r.rid AND m.rn = 1
)
SELECT driver_id, event_timestamp, label_driver_reported_satisfaction, val_to_add, val_to_add_2, conv_rate,
       conv_rate::DOUBLE + val_to_add::DOUBLE AS conv_rate_plus_val1, conv_rate::DOUBLE + val_to_add_2::DOUBLE AS conv_rate_plus_val2,
       'driver_activity_v1' AS feature_service, TIMESTAMP '2024-01-31 00:00:00' AS log_ts, DATE '2024-01-31' AS log_date
FROM hist

-- Third bundle served online: fresh features plus request-time features.
WITH online AS (
  SELECT driver_id, event_timestamp AT TIME ZONE 'UTC' AS event_timestamp, created AT TIME ZONE 'UTC' AS created,
         conv_rate, acc_rate, avg_daily_trips
  FROM (
    SELECT driver_id, event_timestamp, created, conv_rate, acc_rate, avg_daily_trips FROM driver_stats
    UNION ALL
    SELECT driver_id, event_timestamp, created, conv_rate, acc_rate, avg_daily_trips FROM stat_pushes
    WHERE push_to IN ('online', 'online_and_offline')
  )
  QUALIFY row_number() OVER (PARTITION BY driver_id ORDER BY event_timestamp DESC, created DESC, conv_rate DESC NULLS LAST, acc_rate DESC NULLS LAST, avg_daily_trips DESC NULLS LAST) = 1
)
SELECT r.driver_id, r.val_to_add, r.val_to_add_2, o.conv_rate, o.acc_rate, o.avg_daily_trips,
       o.conv_rate::DOUBLE + r.val_to_add::DOUBLE AS conv_rate_plus_val1, o.conv_rate::DOUBLE + r.val_to_add_2::DOUBLE AS conv_rate_plus_val2
FROM driver_requests r LEFT JOIN online o ON o.driver_id = r.driver_id

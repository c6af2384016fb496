-- Per day: requests, those more than an hour late, and the longest delay in whole seconds.
SELECT CAST(dt AS DATE) AS dt_date, COUNT(*) AS requests,
       COUNT(*) FILTER (WHERE epoch_us(received_at) - epoch_us(dt) > 3600000000) AS late_requests,
       MAX((epoch_us(received_at) - epoch_us(dt)) // 1000000) AS max_delay_seconds
  FROM (SELECT DISTINCT request_id, dt, received_at FROM requests) r
 GROUP BY 1

-- Every day from the first to the last log day, with partition name and upper bound.
SELECT CAST(d AS DATE) AS dt_date, 'p' || strftime(CAST(d AS DATE), '%Y%m%d') AS partition_name,
       CAST(CAST(d AS DATE) + 1 AS TIMESTAMP) AS upper_bound
  FROM (SELECT range AS d FROM range((SELECT CAST(MIN(dt) AS DATE) FROM log_users), (SELECT CAST(MAX(dt) AS DATE) FROM log_users) + INTERVAL 1 DAY, INTERVAL 1 DAY))

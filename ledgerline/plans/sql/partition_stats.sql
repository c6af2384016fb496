-- Migrated row count per calendar day, 0 for empty days.
SELECT c.dt_date, c.partition_name, COALESCE(k.n, 0) AS row_count, c.upper_bound
  FROM (SELECT CAST(d AS DATE) AS dt_date, 'p' || strftime(CAST(d AS DATE), '%Y%m%d') AS partition_name,
       CAST(CAST(d AS DATE) + 1 AS TIMESTAMP) AS upper_bound
  FROM (SELECT range AS d FROM range((SELECT CAST(MIN(dt) AS DATE) FROM log_users), (SELECT CAST(MAX(dt) AS DATE) FROM log_users) + INTERVAL 1 DAY, INTERVAL 1 DAY))) c LEFT JOIN (SELECT CAST(dt AS DATE) AS dt_date, COUNT(*) AS n FROM (SELECT dt, idUser, idAction, MIN(Params) AS Params FROM log_users GROUP BY dt, idUser, idAction) x GROUP BY 1) k ON k.dt_date = c.dt_date

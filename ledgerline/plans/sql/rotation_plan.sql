-- Rotation plan as of 2026-03-28: drop before 2026-03-21, keep the rest, add 2026-03-28 to 2026-03-30 when absent.
WITH stats AS (
  SELECT c.dt_date, COALESCE(k.n, 0) AS row_count
    FROM (SELECT CAST(d AS DATE) AS dt_date, 'p' || strftime(CAST(d AS DATE), '%Y%m%d') AS partition_name,
       CAST(CAST(d AS DATE) + 1 AS TIMESTAMP) AS upper_bound
  FROM (SELECT range AS d FROM range((SELECT CAST(MIN(dt) AS DATE) FROM log_users), (SELECT CAST(MAX(dt) AS DATE) FROM log_users) + INTERVAL 1 DAY, INTERVAL 1 DAY))) c LEFT JOIN (SELECT CAST(dt AS DATE) AS dt_date, COUNT(*) AS n FROM (SELECT dt, idUser, idAction, MIN(Params) AS Params FROM log_users GROUP BY dt, idUser, idAction) x GROUP BY 1) k ON k.dt_date = c.dt_date),
ahead AS (SELECT CAST(d AS DATE) AS dt_date FROM range(DATE '2026-03-28', DATE '2026-03-31', INTERVAL 1 DAY) t(d))
SELECT COALESCE(s.dt_date, a.dt_date) AS dt_date, 'p' || strftime(COALESCE(s.dt_date, a.dt_date), '%Y%m%d') AS partition_name,
       COALESCE(s.row_count, 0) AS row_count,
       CASE WHEN s.dt_date IS NULL THEN 'add' WHEN s.dt_date < DATE '2026-03-21' THEN 'drop' ELSE 'keep' END AS action
  FROM stats s FULL OUTER JOIN ahead a ON a.dt_date = s.dt_date

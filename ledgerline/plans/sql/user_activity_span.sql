-- Per user in the journal: first and last operation, operations and active days.
SELECT id_user, MIN(dt) AS first_dt, MAX(dt) AS last_dt, COUNT(*) AS operations, COUNT(DISTINCT CAST(dt AS DATE)) AS active_days
  FROM user_operations GROUP BY id_user

-- Weekly retention of user cohorts (weeks start on Monday).
WITH weeks AS (SELECT DISTINCT id_user, CAST(date_trunc('week', CAST(dt AS DATE)) AS DATE) AS week FROM user_operations),
cohorts AS (SELECT id_user, MIN(week) AS cohort_week FROM weeks GROUP BY id_user),
sizes AS (SELECT cohort_week, COUNT(*) AS cohort_size FROM cohorts GROUP BY 1)
SELECT c.cohort_week, CAST((w.week - c.cohort_week) / 7 AS INTEGER) AS week_offset, COUNT(*) AS active_users, s.cohort_size
  FROM weeks w JOIN cohorts c ON c.id_user = w.id_user JOIN sizes s ON s.cohort_week = c.cohort_week
 GROUP BY c.cohort_week, week_offset, s.cohort_size

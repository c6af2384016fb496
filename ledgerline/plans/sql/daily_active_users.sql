-- Distinct active users per day and country.
SELECT CAST(o.dt AS DATE) AS dt_date, u.id_country, COUNT(DISTINCT o.id_user) AS active_users
  FROM user_operations o JOIN users u ON u.id_user = o.id_user GROUP BY 1, 2

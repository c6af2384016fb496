-- Daily sums for 2026-03-14.
SELECT u.id_country, CAST(o.dt AS DATE) AS dt_date, o.id_type_oper, CAST(SUM(o.amount_oper) AS DECIMAL(38,2)) AS amount_aggregate
  FROM user_operations o JOIN users u ON u.id_user = o.id_user
 WHERE CAST(o.dt AS DATE) = DATE '2026-03-14'
 GROUP BY u.id_country, CAST(o.dt AS DATE), o.id_type_oper

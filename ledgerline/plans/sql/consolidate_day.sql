-- Stored sums after consolidating 2026-03-13 (as of 2026-03-14).
SELECT id_country, dt_date, id_type_oper, amount_aggregate FROM operations_aggregates WHERE dt_date <> DATE '2026-03-13'
UNION ALL
SELECT u.id_country, CAST(o.dt AS DATE) AS dt_date, o.id_type_oper, CAST(SUM(o.amount_oper) AS DECIMAL(38,2)) AS amount_aggregate
  FROM user_operations o JOIN users u ON u.id_user = o.id_user
 WHERE CAST(o.dt AS DATE) = DATE '2026-03-13'
 GROUP BY u.id_country, CAST(o.dt AS DATE), o.id_type_oper

-- Stored sums after recomputing every day from 2026-03-01 to 2026-03-28.
SELECT id_country, dt_date, id_type_oper, amount_aggregate FROM operations_aggregates
 WHERE dt_date NOT BETWEEN DATE '2026-03-01' AND DATE '2026-03-28'
UNION ALL
SELECT u.id_country, CAST(o.dt AS DATE) AS dt_date, o.id_type_oper, CAST(SUM(o.amount_oper) AS DECIMAL(38,2)) AS amount_aggregate
  FROM user_operations o JOIN users u ON u.id_user = o.id_user
 WHERE CAST(o.dt AS DATE) BETWEEN DATE '2026-03-01' AND DATE '2026-03-28'
 GROUP BY u.id_country, CAST(o.dt AS DATE), o.id_type_oper

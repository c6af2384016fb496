-- Stored sums with fresh sums of 2026-03-12 to 2026-03-14 upserted on the natural key.
WITH fresh AS (SELECT u.id_country, CAST(o.dt AS DATE) AS dt_date, o.id_type_oper, CAST(SUM(o.amount_oper) AS DECIMAL(38,2)) AS amount_aggregate
  FROM user_operations o JOIN users u ON u.id_user = o.id_user
 WHERE CAST(o.dt AS DATE) BETWEEN DATE '2026-03-12' AND DATE '2026-03-14'
 GROUP BY u.id_country, CAST(o.dt AS DATE), o.id_type_oper)
SELECT a.id_country, a.dt_date, a.id_type_oper, a.amount_aggregate
  FROM operations_aggregates a
 WHERE NOT EXISTS (SELECT 1 FROM fresh f WHERE f.id_country = a.id_country AND f.dt_date = a.dt_date AND f.id_type_oper = a.id_type_oper)
UNION ALL
SELECT id_country, dt_date, id_type_oper, amount_aggregate FROM fresh

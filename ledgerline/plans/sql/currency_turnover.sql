-- Unconverted daily credits and debits per user currency.
SELECT CAST(o.dt AS DATE) AS dt_date, u.id_currency, COUNT(*) AS operations,
       CAST(SUM(CASE WHEN o.direction = 1 THEN o.amount_oper ELSE 0 END) AS DECIMAL(38,2)) AS credited,
       CAST(SUM(CASE WHEN o.direction = -1 THEN o.amount_oper ELSE 0 END) AS DECIMAL(38,2)) AS debited
  FROM user_operations o JOIN users u ON u.id_user = o.id_user
 GROUP BY 1, 2

-- Three-tier report for 2026-03-05 12:00:00 to 2026-03-20 12:00:00: raw edges, stored sums between.
SELECT 'head' AS tier, * FROM (SELECT CASE WHEN GROUPING(name_country) = 1 THEN 'TOTAL' ELSE name_country END AS country_name,
       CASE WHEN GROUPING(id_type_oper) = 1 THEN 'TOTAL' WHEN id_type_oper = 1 THEN 'Deposit' ELSE 'Withdrawal' END AS oper_name,
       CAST(SUM(gross) AS DECIMAL(38,11)) AS amount_rub,
       CAST(SUM(commission) AS DECIMAL(38,11)) AS amount_comiss_rub,
       CAST(SUM(net) AS DECIMAL(38,7)) AS amount_no_comiss_rub
  FROM (SELECT *, net * commission_pct * 0.01 AS commission, net + net * commission_pct * 0.01 AS gross
  FROM (SELECT v.*, c.name_country FROM (SELECT o.id_operation, o.dt, o.id_user, o.id_type_oper, u.id_currency, u.id_country, o.amount_oper,
       cu.base_rate, t.commission AS commission_pct, t.name_oper,
       CAST(o.amount_oper * cu.base_rate AS DECIMAL(28,7)) AS net
  FROM user_operations o
  JOIN users u ON u.id_user = o.id_user
  JOIN currencies cu ON cu.id_currency = u.id_currency
  JOIN type_opers t ON t.id_type_oper = o.id_type_oper
 WHERE o.dt >= TIMESTAMP '2026-03-05 12:00:00' AND o.dt < LEAST(TIMESTAMP '2026-03-20 12:00:00', CAST(CAST(TIMESTAMP '2026-03-05 12:00:00' AS DATE) + INTERVAL 1 DAY AS TIMESTAMP))) v JOIN countries c ON c.id_country = v.id_country) x) r
 GROUP BY ROLLUP (name_country, id_type_oper)
HAVING COUNT(*) > 0) q
UNION ALL
SELECT 'middle' AS tier, * FROM (SELECT CASE WHEN GROUPING(name_country) = 1 THEN 'TOTAL' ELSE name_country END AS country_name,
       CASE WHEN GROUPING(id_type_oper) = 1 THEN 'TOTAL' WHEN id_type_oper = 1 THEN 'Deposit' ELSE 'Withdrawal' END AS oper_name,
       CAST(SUM(gross) AS DECIMAL(38,11)) AS amount_rub,
       CAST(SUM(commission) AS DECIMAL(38,11)) AS amount_comiss_rub,
       CAST(SUM(net) AS DECIMAL(38,7)) AS amount_no_comiss_rub
  FROM (SELECT *, net * commission_pct * 0.01 AS commission, net + net * commission_pct * 0.01 AS gross
  FROM (SELECT v.*, c.name_country FROM (SELECT a.id_country, a.id_type_oper, CAST(a.amount_aggregate AS DECIMAL(28,7)) AS net, t.commission AS commission_pct
  FROM operations_aggregates a JOIN type_opers t ON t.id_type_oper = a.id_type_oper
 WHERE a.dt_date >= CAST(TIMESTAMP '2026-03-05 12:00:00' AS DATE) + 1 AND a.dt_date < CAST(TIMESTAMP '2026-03-20 12:00:00' AS DATE)) v JOIN countries c ON c.id_country = v.id_country) x) r
 GROUP BY ROLLUP (name_country, id_type_oper)
HAVING COUNT(*) > 0) q
UNION ALL
SELECT 'tail' AS tier, * FROM (SELECT CASE WHEN GROUPING(name_country) = 1 THEN 'TOTAL' ELSE name_country END AS country_name,
       CASE WHEN GROUPING(id_type_oper) = 1 THEN 'TOTAL' WHEN id_type_oper = 1 THEN 'Deposit' ELSE 'Withdrawal' END AS oper_name,
       CAST(SUM(gross) AS DECIMAL(38,11)) AS amount_rub,
       CAST(SUM(commission) AS DECIMAL(38,11)) AS amount_comiss_rub,
       CAST(SUM(net) AS DECIMAL(38,7)) AS amount_no_comiss_rub
  FROM (SELECT *, net * commission_pct * 0.01 AS commission, net + net * commission_pct * 0.01 AS gross
  FROM (SELECT v.*, c.name_country FROM (SELECT o.id_operation, o.dt, o.id_user, o.id_type_oper, u.id_currency, u.id_country, o.amount_oper,
       cu.base_rate, t.commission AS commission_pct, t.name_oper,
       CAST(o.amount_oper * cu.base_rate AS DECIMAL(28,7)) AS net
  FROM user_operations o
  JOIN users u ON u.id_user = o.id_user
  JOIN currencies cu ON cu.id_currency = u.id_currency
  JOIN type_opers t ON t.id_type_oper = o.id_type_oper
 WHERE o.dt >= CAST(CAST(TIMESTAMP '2026-03-20 12:00:00' AS DATE) AS TIMESTAMP) AND o.dt <= TIMESTAMP '2026-03-20 12:00:00' AND CAST(TIMESTAMP '2026-03-20 12:00:00' AS DATE) <> CAST(TIMESTAMP '2026-03-05 12:00:00' AS DATE)) v JOIN countries c ON c.id_country = v.id_country) x) r
 GROUP BY ROLLUP (name_country, id_type_oper)
HAVING COUNT(*) > 0) q

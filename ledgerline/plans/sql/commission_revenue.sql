-- Commission and net in the base currency per day and type.
SELECT CAST(dt AS DATE) AS dt_date, id_type_oper, name_oper, COUNT(*) AS operations,
       CAST(SUM(net) AS DECIMAL(38,6)) AS net_base, CAST(SUM(commission) AS DECIMAL(38,10)) AS commission_base
  FROM (SELECT *, net * commission_pct * 0.01 AS commission, net + net * commission_pct * 0.01 AS gross
  FROM (SELECT o.id_operation, o.dt, o.id_user, o.id_type_oper, u.id_currency, u.id_country, o.amount_oper,
       cu.base_rate, t.commission AS commission_pct, t.name_oper,
       CASE WHEN cu.base_rate IS NULL OR cu.base_rate = 0 THEN NULL ELSE CAST(sign(CAST(o.amount_oper * 100 AS HUGEINT)) * sign(CAST(cu.base_rate * 100000 AS HUGEINT)) * ((2 * abs(CAST(o.amount_oper * 100 AS HUGEINT)) * 1000000000 + abs(CAST(cu.base_rate * 100000 AS HUGEINT))) // (2 * abs(CAST(cu.base_rate * 100000 AS HUGEINT)))) AS DECIMAL(28,0)) * CAST(0.000001 AS DECIMAL(7,6)) END AS net
  FROM user_operations o
  JOIN users u ON u.id_user = o.id_user
  JOIN currencies cu ON cu.id_currency = u.id_currency
  JOIN type_opers t ON t.id_type_oper = o.id_type_oper) x) m
 GROUP BY 1, 2, 3

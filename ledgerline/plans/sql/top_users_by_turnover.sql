-- The 100 users with the largest net turnover, 2026-03-05 12:00:00 to 2026-03-20 12:00:00.
SELECT CAST(row_number() OVER (ORDER BY turnover DESC, id_user ASC) AS INTEGER) AS rank, id_user, turnover, operations
  FROM (SELECT id_user, CAST(SUM(net) AS DECIMAL(38,6)) AS turnover, COUNT(*) AS operations
          FROM (SELECT o.id_operation, o.dt, o.id_user, o.id_type_oper, u.id_currency, u.id_country, o.amount_oper,
       cu.base_rate, t.commission AS commission_pct, t.name_oper,
       CASE WHEN cu.base_rate IS NULL OR cu.base_rate = 0 THEN NULL ELSE CAST(sign(CAST(o.amount_oper * 100 AS HUGEINT)) * sign(CAST(cu.base_rate * 100000 AS HUGEINT)) * ((2 * abs(CAST(o.amount_oper * 100 AS HUGEINT)) * 1000000000 + abs(CAST(cu.base_rate * 100000 AS HUGEINT))) // (2 * abs(CAST(cu.base_rate * 100000 AS HUGEINT)))) AS DECIMAL(28,0)) * CAST(0.000001 AS DECIMAL(7,6)) END AS net
  FROM user_operations o
  JOIN users u ON u.id_user = o.id_user
  JOIN currencies cu ON cu.id_currency = u.id_currency
  JOIN type_opers t ON t.id_type_oper = o.id_type_oper
 WHERE o.dt BETWEEN TIMESTAMP '2026-03-05 12:00:00' AND TIMESTAMP '2026-03-20 12:00:00') v
         WHERE net IS NOT NULL
         GROUP BY id_user) s
 QUALIFY rank <= 100

-- Stored balances per country name in the base currency, with a grand total.
SELECT CASE WHEN GROUPING(c.name_country) = 1 THEN 'TOTAL' ELSE c.name_country END AS country_name,
       COUNT(*) AS users, CAST(SUM(CASE WHEN cu.base_rate IS NULL OR cu.base_rate = 0 THEN NULL ELSE CAST(sign(CAST(u.user_balance * 100 AS HUGEINT)) * sign(CAST(cu.base_rate * 100000 AS HUGEINT)) * ((2 * abs(CAST(u.user_balance * 100 AS HUGEINT)) * 1000000000 + abs(CAST(cu.base_rate * 100000 AS HUGEINT))) // (2 * abs(CAST(cu.base_rate * 100000 AS HUGEINT)))) AS DECIMAL(28,0)) * CAST(0.000001 AS DECIMAL(7,6)) END) AS DECIMAL(38,6)) AS balance_base
  FROM users u JOIN countries c ON c.id_country = u.id_country JOIN currencies cu ON cu.id_currency = u.id_currency
 GROUP BY ROLLUP (c.name_country)
HAVING COUNT(*) > 0

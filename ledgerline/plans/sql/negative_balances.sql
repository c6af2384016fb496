-- Users with a negative stored balance, valued in the base currency.
SELECT u.id_user, u.user_balance, u.id_currency, CASE WHEN cu.base_rate IS NULL OR cu.base_rate = 0 THEN NULL ELSE CAST(sign(CAST(u.user_balance * 100 AS HUGEINT)) * sign(CAST(cu.base_rate * 100000 AS HUGEINT)) * ((2 * abs(CAST(u.user_balance * 100 AS HUGEINT)) * 1000000000 + abs(CAST(cu.base_rate * 100000 AS HUGEINT))) // (2 * abs(CAST(cu.base_rate * 100000 AS HUGEINT)))) AS DECIMAL(28,0)) * CAST(0.000001 AS DECIMAL(7,6)) END AS balance_base
  FROM users u LEFT JOIN currencies cu ON cu.id_currency = u.id_currency
 WHERE u.user_balance < 0

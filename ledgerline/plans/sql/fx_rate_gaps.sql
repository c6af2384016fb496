-- Currencies that cannot be converted, with the users and journal rows holding them.
WITH held AS (SELECT id_currency, COUNT(*) AS users FROM users GROUP BY 1),
ops AS (SELECT u.id_currency, COUNT(*) AS operations FROM user_operations o JOIN users u ON u.id_user = o.id_user GROUP BY 1),
gaps AS (
  SELECT id_currency, name_currency, base_rate, CASE WHEN base_rate IS NULL THEN 'null rate' ELSE 'zero rate' END AS issue
    FROM currencies WHERE base_rate IS NULL OR base_rate = 0
  UNION ALL
  SELECT h.id_currency, NULL, NULL, 'unknown currency' FROM held h WHERE h.id_currency NOT IN (SELECT id_currency FROM currencies))
SELECT g.id_currency, g.name_currency, g.base_rate, g.issue, COALESCE(h.users, 0) AS users, COALESCE(o.operations, 0) AS operations
  FROM gaps g LEFT JOIN held h ON h.id_currency = g.id_currency LEFT JOIN ops o ON o.id_currency = g.id_currency

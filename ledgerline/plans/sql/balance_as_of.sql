-- Every user's balance at 2026-03-15 00:00:00.
SELECT u.id_user, CAST(u.user_balance - COALESCE(l.s, 0) AS DECIMAL(38,2)) AS balance_at, COALESCE(l.n, 0) AS later_operations
  FROM users u LEFT JOIN (SELECT id_user, SUM(amount_oper * direction) AS s, COUNT(*) AS n FROM user_operations
                           WHERE dt > TIMESTAMP '2026-03-15 00:00:00' GROUP BY id_user) l ON l.id_user = u.id_user

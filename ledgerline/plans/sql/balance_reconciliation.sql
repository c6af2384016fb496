-- Stored balance beside the signed journal sum and the implied opening balance.
SELECT u.id_user, u.user_balance, COALESCE(j.n, 0) AS journal_rows, CAST(COALESCE(j.s, 0) AS DECIMAL(38,2)) AS journal_net,
       CAST(u.user_balance - COALESCE(j.s, 0) AS DECIMAL(38,2)) AS implied_opening
  FROM users u LEFT JOIN (SELECT id_user, COUNT(*) AS n, SUM(amount_oper * direction) AS s FROM user_operations GROUP BY id_user) j
    ON j.id_user = u.id_user

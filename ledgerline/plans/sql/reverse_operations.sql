-- Users whose top-ups of 2026-03-14 are cancelled, with the balance before and after.
SELECT o.id_user, o.operations, u.user_balance AS balance_before,
       CAST(u.user_balance - o.net AS DECIMAL(38,2)) AS balance_after
  FROM (SELECT id_user, COUNT(*) AS operations, SUM(amount_oper * direction) AS net
          FROM user_operations
         WHERE id_type_oper = 1 AND dt BETWEEN TIMESTAMP '2026-03-14 00:00:00' AND TIMESTAMP '2026-03-14 23:59:59'
         GROUP BY id_user) o
  LEFT JOIN users u ON u.id_user = o.id_user

-- Balance before and after every journal row of known users, counted back from the stored balance.
SELECT o.id_operation, o.id_user, o.dt, CAST(o.amount_oper * o.direction AS DECIMAL(23,2)) AS signed_amount,
       CAST(u.user_balance - COALESCE(SUM(o.amount_oper * o.direction) OVER (PARTITION BY o.id_user ORDER BY o.dt, o.id_operation
            ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING), 0) - o.amount_oper * o.direction AS DECIMAL(38,2)) AS balance_before,
       CAST(u.user_balance - COALESCE(SUM(o.amount_oper * o.direction) OVER (PARTITION BY o.id_user ORDER BY o.dt, o.id_operation
            ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING), 0) AS DECIMAL(38,2)) AS balance_after
  FROM user_operations o JOIN users u ON u.id_user = o.id_user

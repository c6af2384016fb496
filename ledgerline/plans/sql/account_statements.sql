-- Opening line, operations and closing line of every user, balances counted back from today's.
WITH lines AS (
  SELECT id_user, user_balance, 'opening' AS line_kind, TIMESTAMP '2026-03-08' AS dt, NULL AS id_operation,
         NULL AS oper_name, NULL AS signed_amount, 0 AS part FROM users
  UNION ALL
  SELECT id_user, user_balance, 'closing', TIMESTAMP '2026-03-22', NULL, NULL, NULL, 2 FROM users
  UNION ALL
  SELECT u.id_user, u.user_balance, 'operation', o.dt, o.id_operation, t.name_oper, o.amount_oper * o.direction, 1
    FROM user_operations o JOIN users u ON u.id_user = o.id_user LEFT JOIN type_opers t ON t.id_type_oper = o.id_type_oper
   WHERE o.dt >= TIMESTAMP '2026-03-08'
), placed AS (
  SELECT *, row_number() OVER w - 1 AS line_no,
         COALESCE(SUM(signed_amount) OVER (w ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING), 0) AS later
    FROM lines
  WINDOW w AS (PARTITION BY id_user ORDER BY CASE WHEN part = 1 AND dt >= TIMESTAMP '2026-03-22' THEN 3 ELSE part END, dt, id_operation)
)
SELECT id_user, line_no, line_kind, dt, id_operation, oper_name, CAST(signed_amount AS DECIMAL(23,2)) AS signed_amount,
       CAST(user_balance - later AS DECIMAL(38,2)) AS balance
  FROM placed WHERE part <> 1 OR dt < TIMESTAMP '2026-03-22'

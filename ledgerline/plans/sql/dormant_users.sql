-- Users without operations in the 14 days before 2026-03-29 00:00:00.
SELECT u.id_user, (SELECT MAX(dt) FROM user_operations o WHERE o.id_user = u.id_user AND o.dt < TIMESTAMP '2026-03-29 00:00:00') AS last_activity,
       u.user_balance
  FROM users u
 WHERE NOT EXISTS (SELECT 1 FROM user_operations o WHERE o.id_user = u.id_user
                      AND o.dt >= TIMESTAMP '2026-03-15 00:00:00' AND o.dt < TIMESTAMP '2026-03-29 00:00:00')

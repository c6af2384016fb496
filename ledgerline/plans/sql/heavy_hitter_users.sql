-- Users holding at least one percent of all journal rows, with their exact counts.
SELECT id_user, COUNT(*) AS rows_estimate FROM user_operations GROUP BY id_user
HAVING COUNT(*) >= 0.01 * (SELECT COUNT(*) FROM user_operations)

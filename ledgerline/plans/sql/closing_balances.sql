-- Balances after posting: the last executed balance per user, else the stored one.
{decided_requests}, last AS (
  SELECT id_user, arg_max(balance_after, (dt, request_id)) AS closing FROM outcomes WHERE exec_state = 'executed' GROUP BY id_user)
SELECT u.id_user, COALESCE(l.closing, u.user_balance) AS user_balance, u.id_currency, u.id_country
  FROM users u LEFT JOIN last l ON l.id_user = u.id_user

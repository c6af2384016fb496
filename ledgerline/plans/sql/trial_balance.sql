-- Per day and currency, balances counted back from today's, with the day's credits and debits.
WITH accounts AS (SELECT * FROM users WHERE user_balance IS NOT NULL),
held AS (SELECT id_currency, SUM(user_balance) AS total FROM accounts GROUP BY 1),
moves AS (SELECT a.id_currency, CAST(o.dt AS DATE) AS day, o.direction, o.amount_oper
            FROM user_operations o JOIN accounts a ON a.id_user = o.id_user),
days AS (SELECT CAST(d AS DATE) AS dt_date FROM generate_series(TIMESTAMP '2026-03-01', TIMESTAMP '2026-03-28', INTERVAL 1 DAY) g(d))
SELECT dt_date, h.id_currency,
       CAST(total - COALESCE(SUM(amount_oper * direction) FILTER (WHERE day >= dt_date), 0) AS DECIMAL(38,2)) AS opening,
       CAST(COALESCE(SUM(amount_oper) FILTER (WHERE day = dt_date AND direction = 1), 0) AS DECIMAL(38,2)) AS credited,
       CAST(COALESCE(SUM(amount_oper) FILTER (WHERE day = dt_date AND direction = -1), 0) AS DECIMAL(38,2)) AS debited,
       CAST(total - COALESCE(SUM(amount_oper * direction) FILTER (WHERE day > dt_date), 0) AS DECIMAL(38,2)) AS closing
  FROM held h CROSS JOIN days LEFT JOIN moves m ON m.id_currency = h.id_currency
 GROUP BY dt_date, h.id_currency, total

-- Each known user's closing balance on every day with operations.
SELECT d.id_user, d.dt_date, d.operations,
       CAST(u.user_balance - COALESCE(SUM(d.day_sum) OVER (PARTITION BY d.id_user ORDER BY d.dt_date
            ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING), 0) AS DECIMAL(38,2)) AS closing_balance
  FROM (SELECT id_user, CAST(dt AS DATE) AS dt_date, COUNT(*) AS operations, SUM(amount_oper * direction) AS day_sum
          FROM user_operations GROUP BY 1, 2) d
  JOIN users u ON u.id_user = d.id_user

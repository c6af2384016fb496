-- Per user and day: operations, credits, debits and net flow.
SELECT id_user, CAST(dt AS DATE) AS dt_date, COUNT(*) AS operations,
       CAST(SUM(CASE WHEN direction = 1 THEN amount_oper ELSE 0 END) AS DECIMAL(38,2)) AS credited,
       CAST(SUM(CASE WHEN direction = -1 THEN amount_oper ELSE 0 END) AS DECIMAL(38,2)) AS debited,
       CAST(SUM(amount_oper * direction) AS DECIMAL(38,2)) AS net_flow
  FROM user_operations GROUP BY 1, 2

-- Requests and amounts per day, outcome state and error.
{decided_requests}
SELECT CAST(dt AS DATE) AS dt_date, exec_state, error, COUNT(*) AS requests, CAST(SUM(amount_oper) AS DECIMAL(38,2)) AS amount
  FROM outcomes GROUP BY 1, 2, 3

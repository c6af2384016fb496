-- Requests and requested amount per day, hour and type.
SELECT CAST(dt AS DATE) AS dt_date, CAST(hour(dt) AS INTEGER) AS hour, id_type_oper, COUNT(*) AS requests,
       CAST(SUM(amount_oper) AS DECIMAL(38,2)) AS amount
  FROM (SELECT DISTINCT request_id, dt, id_user, amount_oper, id_type_oper FROM requests) r
 GROUP BY 1, 2, 3

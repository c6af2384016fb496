-- Keys on stored days where stored and recomputed sums differ.
WITH stored AS (
  SELECT id_country, dt_date, id_type_oper, CAST(SUM(amount_aggregate) AS DECIMAL(38,2)) AS stored_amount, COUNT(*) AS stored_rows
    FROM operations_aggregates GROUP BY 1, 2, 3),
fresh AS (SELECT u.id_country, CAST(o.dt AS DATE) AS dt_date, o.id_type_oper, CAST(SUM(o.amount_oper) AS DECIMAL(38,2)) AS amount_aggregate
  FROM user_operations o JOIN users u ON u.id_user = o.id_user
 WHERE CAST(o.dt AS DATE) IN (SELECT dt_date FROM operations_aggregates)
 GROUP BY u.id_country, CAST(o.dt AS DATE), o.id_type_oper)
SELECT COALESCE(s.id_country, f.id_country) AS id_country, COALESCE(s.dt_date, f.dt_date) AS dt_date,
       COALESCE(s.id_type_oper, f.id_type_oper) AS id_type_oper, s.stored_amount, COALESCE(s.stored_rows, 0) AS stored_rows,
       f.amount_aggregate AS fresh_amount
  FROM stored s FULL OUTER JOIN fresh f
    ON s.id_country = f.id_country AND s.dt_date = f.dt_date AND s.id_type_oper = f.id_type_oper
 WHERE s.stored_amount IS DISTINCT FROM f.amount_aggregate

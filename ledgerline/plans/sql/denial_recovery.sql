-- Denied debits per day, and those followed within 24 hours by a top-up or by a debit at least as large.
WITH parsed AS (
  SELECT dt, idUser, idAction, json_extract_string(Params, '$.exec_state') AS exec_state,
         TRY_CAST(json_extract_string(Params, '$.amount_oper') AS DECIMAL(19,2)) AS amount_oper
    FROM (SELECT DISTINCT * FROM log_users) l
   WHERE CASE WHEN json_valid(Params) THEN json_type(Params) END = 'OBJECT'
), denials AS (
  SELECT row_number() OVER () AS n, * FROM parsed WHERE exec_state = 'denied'
), followed AS (
  SELECT d.n, d.dt, COALESCE(bool_or(e.idAction = 1), false) AS topped_up,
         COALESCE(bool_or(e.idAction = 2 AND e.amount_oper >= d.amount_oper), false) AS recovered
    FROM denials d LEFT JOIN parsed e
      ON e.idUser = d.idUser AND e.exec_state = 'executed' AND e.dt > d.dt AND e.dt <= d.dt + INTERVAL 24 HOUR
   GROUP BY 1, 2
)
SELECT CAST(dt AS DATE) AS dt_date, COUNT(*) AS denials, COUNT(*) FILTER (WHERE topped_up) AS topped_up,
       COUNT(*) FILTER (WHERE recovered) AS recovered
  FROM followed GROUP BY 1

-- Keys where executed log rows (exact repeats once) and journal rows differ in count.
WITH logged AS (
  SELECT idUser AS id_user, dt, id_type_oper, amount_oper, COUNT(*) AS log_rows
    FROM (SELECT dt, idUser, idAction, Params,
       CASE WHEN Params IS NULL THEN 'null' WHEN ok THEN 'ok' ELSE 'invalid' END AS params_status,
       CASE WHEN ok THEN json_extract_string(Params, '$.exec_state') END AS exec_state,
       CASE WHEN ok THEN json_extract_string(Params, '$.error') END AS error,
       CASE WHEN ok THEN TRY_CAST(json_extract_string(Params, '$.amount_oper') AS DECIMAL(19,2)) END AS amount_oper,
       CASE WHEN ok THEN TRY_CAST(json_extract_string(Params, '$.id_type_oper') AS INTEGER) END AS id_type_oper,
       CASE WHEN ok THEN TRY_CAST(json_extract_string(Params, '$.balance_before') AS DECIMAL(19,2)) END AS balance_before,
       CASE WHEN ok THEN TRY_CAST(json_extract_string(Params, '$.balance_after') AS DECIMAL(19,2)) END AS balance_after
  FROM (SELECT *, COALESCE(CASE WHEN json_valid(Params) THEN json_type(Params) END = 'OBJECT', false) AS ok FROM (SELECT DISTINCT * FROM log_users)) l) p
   WHERE params_status = 'ok' AND exec_state = 'executed'
   GROUP BY 1, 2, 3, 4),
journal AS (SELECT id_user, dt, id_type_oper, amount_oper, COUNT(*) AS journal_rows FROM user_operations GROUP BY 1, 2, 3, 4)
SELECT COALESCE(j.id_user, l.id_user) AS id_user, COALESCE(j.dt, l.dt) AS dt, COALESCE(j.id_type_oper, l.id_type_oper) AS id_type_oper,
       COALESCE(j.amount_oper, l.amount_oper) AS amount_oper, COALESCE(j.journal_rows, 0) AS journal_rows,
       COALESCE(l.log_rows, 0) AS log_rows
  FROM journal j FULL OUTER JOIN logged l
    ON j.id_user = l.id_user AND j.dt = l.dt AND j.id_type_oper = l.id_type_oper AND j.amount_oper = l.amount_oper
 WHERE COALESCE(j.journal_rows, 0) <> COALESCE(l.log_rows, 0)

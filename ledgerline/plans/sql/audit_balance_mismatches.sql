-- Executed audit rows whose balance after differs from balance before plus amount times the type's direction.
WITH parsed AS (
  SELECT dt, idUser, idAction,
         TRY_CAST(json_extract_string(Params, '$.id_type_oper') AS INTEGER) AS id_type_oper,
         TRY_CAST(json_extract_string(Params, '$.amount_oper') AS DECIMAL(19,2)) AS amount_oper,
         TRY_CAST(json_extract_string(Params, '$.balance_before') AS DECIMAL(19,2)) AS balance_before,
         TRY_CAST(json_extract_string(Params, '$.balance_after') AS DECIMAL(19,2)) AS balance_after
    FROM (SELECT *, COALESCE(CASE WHEN json_valid(Params) THEN json_type(Params) END = 'OBJECT', false) AS ok FROM log_users) l
   WHERE ok AND json_extract_string(Params, '$.exec_state') = 'executed')
SELECT p.dt, p.idUser, p.idAction, p.id_type_oper, p.amount_oper, p.balance_before, p.balance_after,
       CAST(p.balance_before + p.amount_oper * t.direction AS DECIMAL(38,2)) AS expected_after
  FROM parsed p LEFT JOIN type_opers t ON t.id_type_oper = p.id_type_oper
 WHERE p.balance_after IS DISTINCT FROM CAST(p.balance_before + p.amount_oper * t.direction AS DECIMAL(38,2))

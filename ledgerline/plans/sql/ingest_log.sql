-- Log rows whose payload is missing or a readable object, parsed.
SELECT * FROM (SELECT dt, idUser, idAction, Params,
       CASE WHEN Params IS NULL THEN 'null' WHEN ok THEN 'ok' ELSE 'invalid' END AS params_status,
       CASE WHEN ok THEN json_extract_string(Params, '$.exec_state') END AS exec_state,
       CASE WHEN ok THEN json_extract_string(Params, '$.error') END AS error,
       CASE WHEN ok THEN TRY_CAST(json_extract_string(Params, '$.amount_oper') AS DECIMAL(19,2)) END AS amount_oper,
       CASE WHEN ok THEN TRY_CAST(json_extract_string(Params, '$.id_type_oper') AS INTEGER) END AS id_type_oper,
       CASE WHEN ok THEN TRY_CAST(json_extract_string(Params, '$.balance_before') AS DECIMAL(19,2)) END AS balance_before,
       CASE WHEN ok THEN TRY_CAST(json_extract_string(Params, '$.balance_after') AS DECIMAL(19,2)) END AS balance_after
  FROM (SELECT *, COALESCE(CASE WHEN json_valid(Params) THEN json_type(Params) END = 'OBJECT', false) AS ok FROM log_users) l) p WHERE params_status IN ('ok', 'null')

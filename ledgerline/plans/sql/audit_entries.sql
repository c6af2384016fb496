-- Audit rows of logged outcomes with their JSON payload text.
{decided_requests}
SELECT dt, id_user AS idUser, action_id AS idAction,
       CASE WHEN exec_state = 'executed'
            THEN '{"exec_state": "executed", "amount_oper": ' || COALESCE(CAST(amount_oper AS VARCHAR), 'null') || ', "id_type_oper": ' || COALESCE(CAST(id_type_oper AS VARCHAR), 'null')
                 || ', "balance_after": ' || COALESCE(CAST(balance_after AS VARCHAR), 'null') || ', "balance_before": ' || COALESCE(CAST(balance_before AS VARCHAR), 'null') || '}'
            ELSE '{"error": "' || error || '", "exec_state": "' || exec_state || '", "amount_oper": ' || COALESCE(CAST(amount_oper AS VARCHAR), 'null')
                 || ', "id_type_oper": ' || COALESCE(CAST(id_type_oper AS VARCHAR), 'null') || '}' END AS Params
  FROM outcomes WHERE logged

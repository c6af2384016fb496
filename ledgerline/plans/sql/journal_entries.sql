-- Journal rows of executed requests.
{decided_requests}
SELECT request_id AS id_operation, dt, id_user, id_type_oper, direction, amount_oper FROM outcomes WHERE exec_state = 'executed'

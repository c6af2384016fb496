-- One row per request id with the number of rows that carried it.
SELECT request_id, any_value(dt) AS dt, any_value(received_at) AS received_at, any_value(id_user) AS id_user,
       any_value(amount_oper) AS amount_oper, any_value(id_type_oper) AS id_type_oper, COUNT(*) AS copies
  FROM requests GROUP BY request_id

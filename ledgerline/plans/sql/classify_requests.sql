-- Each distinct request with its direction, action code and the stored balance.
WITH req AS (
  SELECT DISTINCT request_id, dt, id_user, amount_oper, id_type_oper FROM requests
), cls AS (
  SELECT r.request_id, r.dt, r.id_user, r.amount_oper, r.id_type_oper, t.direction,
         CAST(CASE WHEN t.id_type_oper IS NULL THEN 0 WHEN t.direction = 1 THEN 1 WHEN t.direction = -1 THEN 2 END AS BIGINT) AS action_id,
         u.user_balance, t.id_type_oper IS NOT NULL AS type_known, u.id_user IS NOT NULL AS user_known
    FROM req r
    LEFT JOIN type_opers t ON t.id_type_oper = r.id_type_oper
    LEFT JOIN users u ON u.id_user = r.id_user
)
SELECT request_id, dt, id_user, amount_oper, id_type_oper, direction, action_id, user_balance, type_known, user_known FROM cls

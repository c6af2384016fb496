WITH RECURSIVE req AS (
  SELECT DISTINCT request_id, dt, id_user, amount_oper, id_type_oper FROM requests
), cls AS (
  SELECT r.request_id, r.dt, r.id_user, r.amount_oper, r.id_type_oper, t.direction,
         CAST(CASE WHEN t.id_type_oper IS NULL THEN 0 WHEN t.direction = 1 THEN 1 WHEN t.direction = -1 THEN 2 END AS BIGINT) AS action_id,
         u.user_balance, t.id_type_oper IS NOT NULL AS type_known, u.id_user IS NOT NULL AS user_known
    FROM req r
    LEFT JOIN type_opers t ON t.id_type_oper = r.id_type_oper
    LEFT JOIN users u ON u.id_user = r.id_user
),
fold_in AS (
  SELECT *, row_number() OVER (PARTITION BY id_user ORDER BY dt, request_id) AS rn
    FROM cls WHERE type_known AND id_user IS NOT NULL AND user_known AND user_balance IS NOT NULL
), steps AS (
  SELECT f.id_user, f.rn, f.request_id, CAST(f.user_balance AS DECIMAL(38,2)) AS b_before,
         CASE WHEN f.direction = -1 AND f.amount_oper IS NOT NULL AND CAST(f.user_balance AS DECIMAL(38,2)) < f.amount_oper THEN 'denied'
                 WHEN f.amount_oper IS NULL THEN 'error'
                 WHEN abs((CAST(f.user_balance AS DECIMAL(38,2)) + f.amount_oper * f.direction)) > 99999999999999999.99 THEN 'error'
                 WHEN f.direction NOT IN (1, -1) THEN 'error'
                 ELSE 'executed' END AS exec_state, CASE WHEN f.direction = -1 AND f.amount_oper IS NOT NULL AND CAST(f.user_balance AS DECIMAL(38,2)) < f.amount_oper THEN CAST(f.user_balance AS DECIMAL(38,2))
                 WHEN f.amount_oper IS NULL THEN NULL
                 WHEN abs((CAST(f.user_balance AS DECIMAL(38,2)) + f.amount_oper * f.direction)) > 99999999999999999.99 THEN NULL
                 ELSE (CAST(f.user_balance AS DECIMAL(38,2)) + f.amount_oper * f.direction) END AS b_after, CASE WHEN f.direction IN (1, -1) AND f.amount_oper IS NOT NULL
                      AND NOT (f.direction = -1 AND CAST(f.user_balance AS DECIMAL(38,2)) < f.amount_oper)
                      AND abs((CAST(f.user_balance AS DECIMAL(38,2)) + f.amount_oper * f.direction)) <= 99999999999999999.99 THEN (CAST(f.user_balance AS DECIMAL(38,2)) + f.amount_oper * f.direction) ELSE CAST(f.user_balance AS DECIMAL(38,2)) END AS b_next
    FROM fold_in f WHERE f.rn = 1
  UNION ALL
  SELECT f.id_user, f.rn, f.request_id, s.b_next AS b_before,
         CASE WHEN f.direction = -1 AND f.amount_oper IS NOT NULL AND s.b_next < f.amount_oper THEN 'denied'
                 WHEN f.amount_oper IS NULL THEN 'error'
                 WHEN abs((s.b_next + f.amount_oper * f.direction)) > 99999999999999999.99 THEN 'error'
                 WHEN f.direction NOT IN (1, -1) THEN 'error'
                 ELSE 'executed' END AS exec_state, CASE WHEN f.direction = -1 AND f.amount_oper IS NOT NULL AND s.b_next < f.amount_oper THEN s.b_next
                 WHEN f.amount_oper IS NULL THEN NULL
                 WHEN abs((s.b_next + f.amount_oper * f.direction)) > 99999999999999999.99 THEN NULL
                 ELSE (s.b_next + f.amount_oper * f.direction) END AS b_after, CASE WHEN f.direction IN (1, -1) AND f.amount_oper IS NOT NULL
                      AND NOT (f.direction = -1 AND s.b_next < f.amount_oper)
                      AND abs((s.b_next + f.amount_oper * f.direction)) <= 99999999999999999.99 THEN (s.b_next + f.amount_oper * f.direction) ELSE s.b_next END AS b_next
    FROM steps s JOIN fold_in f ON f.id_user = s.id_user AND f.rn = s.rn + 1
), outcomes AS (
  SELECT f.request_id, f.dt, f.id_user, f.amount_oper, f.id_type_oper, f.direction, f.action_id, s.exec_state,
         CASE WHEN s.exec_state = 'denied' THEN 'not enough funds' END AS error,
         CAST(s.b_before AS DECIMAL(19,2)) AS balance_before, CAST(s.b_after AS DECIMAL(19,2)) AS balance_after,
         s.exec_state IN ('denied', 'executed') AS logged
    FROM steps s JOIN fold_in f ON f.request_id = s.request_id
  UNION ALL
  SELECT request_id, dt, id_user, amount_oper, id_type_oper, direction, action_id, 'error' AS exec_state,
         CASE WHEN NOT type_known THEN 'invalid id_type_oper' ELSE 'invalid id_user' END AS error,
         CAST(NULL AS DECIMAL(19,2)) AS balance_before, CAST(NULL AS DECIMAL(19,2)) AS balance_after,
         id_user IS NOT NULL AND action_id IS NOT NULL AS logged
    FROM cls WHERE NOT (type_known AND id_user IS NOT NULL AND user_known AND user_balance IS NOT NULL)
)

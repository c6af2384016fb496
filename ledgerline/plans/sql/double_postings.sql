-- Operations like the one before them in user, type, direction and amount, at most 24 hours later.
WITH series AS (
  SELECT *, lag(id_operation) OVER w AS previous_id, coalesce(dt <= lag(dt) OVER w + INTERVAL 24 HOUR, false) AS repeated
    FROM user_operations
  WINDOW w AS (PARTITION BY id_user, id_type_oper, direction, amount_oper ORDER BY dt, id_operation)
), chains AS (
  SELECT *, last_value(CASE WHEN NOT repeated THEN id_operation END IGNORE NULLS) OVER (
              PARTITION BY id_user, id_type_oper, direction, amount_oper ORDER BY dt, id_operation) AS first_id
    FROM series
)
SELECT id_operation, id_user, id_type_oper, amount_oper, dt, previous_id, first_id FROM chains WHERE repeated

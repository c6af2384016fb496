-- Stored sums after posting the requests that arrived on 2026-03-14 and restating every day they touch.
WITH arrived AS (
  SELECT * FROM requests WHERE CAST(received_at AS DATE) = DATE '2026-03-14'
), posted AS (
  SELECT * FROM (WITH requests AS (SELECT * FROM arrived) SELECT * FROM (
{decided_requests}
SELECT * FROM outcomes WHERE exec_state = 'executed'))
), journal AS (
  SELECT dt, id_user, id_type_oper, amount_oper FROM user_operations
  UNION ALL SELECT dt, id_user, id_type_oper, amount_oper FROM posted
), affected AS (
  SELECT DATE '2026-03-14' AS day UNION SELECT CAST(dt AS DATE) FROM posted
)
SELECT id_country, dt_date, id_type_oper, amount_aggregate FROM operations_aggregates WHERE dt_date NOT IN (SELECT day FROM affected)
UNION ALL
SELECT u.id_country, CAST(j.dt AS DATE), j.id_type_oper, CAST(SUM(j.amount_oper) AS DECIMAL(38,2))
  FROM journal j JOIN users u ON u.id_user = j.id_user
 WHERE CAST(j.dt AS DATE) IN (SELECT day FROM affected)
 GROUP BY ALL

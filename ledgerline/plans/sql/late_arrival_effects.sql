-- Requests whose state differs between posting by the time they were made and by the time they arrived.
WITH made AS (
  SELECT DISTINCT request_id, id_user, dt, received_at, amount_oper FROM requests
), arrived AS (
  SELECT request_id, received_at AS dt, id_user, amount_oper, id_type_oper FROM requests
), nightly AS (
  SELECT * FROM (
{decided_requests}
SELECT request_id, exec_state, balance_before FROM outcomes)
), live AS (
  SELECT * FROM (WITH requests AS (SELECT * FROM arrived) SELECT * FROM (
{decided_requests}
SELECT request_id, exec_state, balance_before FROM outcomes))
)
SELECT m.request_id, m.id_user, m.dt, m.received_at, m.amount_oper, n.exec_state AS nightly_state, l.exec_state AS live_state,
       n.balance_before AS nightly_balance, l.balance_before AS live_balance
  FROM made m JOIN nightly n ON n.request_id = m.request_id JOIN live l ON l.request_id = m.request_id
 WHERE n.exec_state <> l.exec_state

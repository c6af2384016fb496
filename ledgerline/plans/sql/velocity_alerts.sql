-- Users with five or more requests within 60 seconds of one of their requests (brute force).
WITH r AS (SELECT DISTINCT request_id, dt, id_user FROM requests WHERE id_user IS NOT NULL),
counts AS (
  SELECT a.id_user, a.request_id, a.dt, COUNT(*) AS n
    FROM r a JOIN r b ON a.id_user = b.id_user AND b.dt >= a.dt AND b.dt <= a.dt + INTERVAL 60 SECOND
   GROUP BY a.id_user, a.request_id, a.dt)
SELECT id_user, MAX(n) AS max_requests, arg_min(dt, (-n, dt)) AS burst_start
  FROM counts GROUP BY id_user HAVING MAX(n) >= 5

-- Distinct requests per hour of arrival and how posting decided them.
{decided_requests}
SELECT date_trunc('hour', a.received_at) AS arrival_hour, COUNT(*) AS requests,
       COUNT(*) FILTER (WHERE exec_state = 'executed') AS executed,
       COUNT(*) FILTER (WHERE exec_state = 'denied') AS denied,
       COUNT(*) FILTER (WHERE exec_state = 'error') AS errors
  FROM outcomes JOIN (SELECT request_id, MIN(received_at) AS received_at FROM requests GROUP BY 1) a USING (request_id)
 GROUP BY 1

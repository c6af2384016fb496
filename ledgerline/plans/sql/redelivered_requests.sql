-- Request ids carried by several rows, with the number of distinct versions.
SELECT request_id, SUM(n) AS copies, COUNT(*) AS versions
  FROM (SELECT request_id, dt, received_at, id_user, amount_oper, id_type_oper, COUNT(*) AS n FROM requests GROUP BY ALL) v
 GROUP BY request_id HAVING SUM(n) >= 2

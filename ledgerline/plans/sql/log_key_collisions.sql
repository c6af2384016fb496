-- Log keys whose rows carry two or more distinct payloads (NULL counts as one).
SELECT idUser, idAction, dt, COUNT(*) AS log_rows,
       COUNT(DISTINCT Params) + MAX(CASE WHEN Params IS NULL THEN 1 ELSE 0 END) AS distinct_params,
       COUNT(DISTINCT Params) + MAX(CASE WHEN Params IS NULL THEN 1 ELSE 0 END) - 1 AS lost_rows
  FROM log_users GROUP BY idUser, idAction, dt
HAVING COUNT(DISTINCT Params) + MAX(CASE WHEN Params IS NULL THEN 1 ELSE 0 END) >= 2

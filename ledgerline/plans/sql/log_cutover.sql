SELECT CAST(dt AS DATE) AS dt_date, count(*) AS old_rows, count(DISTINCT (idUser, idAction, dt)) AS new_rows
FROM log_users
GROUP BY 1

-- One log row per (idUser, idAction, dt): the smallest payload in byte order, non-NULL first.
SELECT dt, idUser, idAction, MIN(Params) AS Params FROM log_users GROUP BY dt, idUser, idAction

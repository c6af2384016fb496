-- The migrated log: one row per key with its day.
SELECT dt, idUser, idAction, Params, CAST(dt AS DATE) AS dt_date FROM (SELECT dt, idUser, idAction, MIN(Params) AS Params FROM log_users GROUP BY dt, idUser, idAction) k

-- The migrated rows of partition p20260314.
SELECT dt, idUser, idAction, Params, CAST(dt AS DATE) AS dt_date FROM (SELECT dt, idUser, idAction, MIN(Params) AS Params FROM log_users GROUP BY dt, idUser, idAction) k WHERE CAST(dt AS DATE) = DATE '2026-03-14'

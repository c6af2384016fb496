-- Journal days without any stored daily sum.
SELECT CAST(dt AS DATE) AS dt_date, COUNT(*) AS operations
  FROM user_operations
 WHERE CAST(dt AS DATE) NOT IN (SELECT dt_date FROM operations_aggregates)
 GROUP BY 1

-- Natural keys stored more than once.
SELECT id_country, dt_date, id_type_oper, COUNT(*) AS stored_rows, MIN(amount_aggregate) AS min_amount,
       MAX(amount_aggregate) AS max_amount, MIN(id_aggr_oper) AS first_id, MAX(id_aggr_oper) AS last_id
  FROM operations_aggregates
 GROUP BY 1, 2, 3
HAVING COUNT(*) >= 2

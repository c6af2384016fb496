-- Journal rows valued in the base currency by multiplying by the user's rate.
SELECT id_operation, dt, id_user, id_type_oper, id_currency, id_country, amount_oper, base_rate, commission_pct,
       net, commission, gross
  FROM (SELECT *, net * commission_pct * 0.01 AS commission, net + net * commission_pct * 0.01 AS gross
  FROM (SELECT o.id_operation, o.dt, o.id_user, o.id_type_oper, u.id_currency, u.id_country, o.amount_oper,
       cu.base_rate, t.commission AS commission_pct, t.name_oper,
       CAST(o.amount_oper * cu.base_rate AS DECIMAL(28,7)) AS net
  FROM user_operations o
  JOIN users u ON u.id_user = o.id_user
  JOIN currencies cu ON cu.id_currency = u.id_currency
  JOIN type_opers t ON t.id_type_oper = o.id_type_oper) x) m

-- Journal rows with a missing user, type, currency or country.
SELECT o.id_operation, o.id_user, o.id_type_oper, u.id_user IS NULL AS unknown_user, t.id_type_oper IS NULL AS unknown_type,
       CASE WHEN u.id_user IS NOT NULL THEN cu.id_currency IS NULL END AS unknown_currency,
       CASE WHEN u.id_user IS NOT NULL THEN c.id_country IS NULL END AS unknown_country
  FROM user_operations o
  LEFT JOIN users u ON u.id_user = o.id_user
  LEFT JOIN type_opers t ON t.id_type_oper = o.id_type_oper
  LEFT JOIN currencies cu ON cu.id_currency = u.id_currency
  LEFT JOIN countries c ON c.id_country = u.id_country
 WHERE u.id_user IS NULL OR t.id_type_oper IS NULL OR (u.id_user IS NOT NULL AND (cu.id_currency IS NULL OR c.id_country IS NULL))

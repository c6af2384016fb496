-- Journal rows whose direction differs from their type's.
SELECT o.id_operation, o.id_type_oper, o.direction, t.direction AS type_direction
  FROM user_operations o JOIN type_opers t ON t.id_type_oper = o.id_type_oper
 WHERE o.direction <> t.direction

-- Rows breaking each rule on the dimension tables and users.
SELECT 'countries' AS table_name, 'null_name' AS check_name, COUNT(*) FILTER (WHERE name_country IS NULL) AS violations FROM countries
UNION ALL SELECT 'countries', 'duplicate_name', COUNT(*) FROM countries c
  WHERE name_country IS NOT NULL AND EXISTS (SELECT 1 FROM countries d WHERE d.name_country = c.name_country AND d.id_country <> c.id_country)
UNION ALL SELECT 'currencies', 'null_rate', COUNT(*) FILTER (WHERE base_rate IS NULL) FROM currencies
UNION ALL SELECT 'currencies', 'zero_rate', COUNT(*) FILTER (WHERE base_rate = 0) FROM currencies
UNION ALL SELECT 'currencies', 'null_name', COUNT(*) FILTER (WHERE name_currency IS NULL) FROM currencies
UNION ALL SELECT 'type_opers', 'null_name', COUNT(*) FILTER (WHERE name_oper IS NULL) FROM type_opers
UNION ALL SELECT 'type_opers', 'null_commission', COUNT(*) FILTER (WHERE commission IS NULL) FROM type_opers
UNION ALL SELECT 'type_opers', 'bad_direction', COUNT(*) FILTER (WHERE direction IS NULL OR direction NOT IN (1, -1)) FROM type_opers
UNION ALL SELECT 'users', 'null_balance', COUNT(*) FILTER (WHERE user_balance IS NULL) FROM users
UNION ALL SELECT 'users', 'unknown_currency', COUNT(*) FROM users WHERE id_currency NOT IN (SELECT id_currency FROM currencies)
UNION ALL SELECT 'users', 'unknown_country', COUNT(*) FROM users WHERE id_country NOT IN (SELECT id_country FROM countries)

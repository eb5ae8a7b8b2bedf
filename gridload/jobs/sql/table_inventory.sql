SELECT 'billing_account' AS table_name, count(*) AS row_count FROM billing_account UNION ALL SELECT 'code_value' AS table_name, count(*) AS row_count FROM code_value UNION ALL SELECT 'customer_contact' AS table_name, count(*) AS row_count FROM customer_contact UNION ALL SELECT 'customer_master' AS table_name, count(*) AS row_count FROM customer_master UNION ALL SELECT 'energy_account' AS table_name, count(*) AS row_count FROM energy_account UNION ALL SELECT 'meter' AS table_name, count(*) AS row_count FROM meter UNION ALL SELECT 'monthly_usage' AS table_name, count(*) AS row_count FROM monthly_usage UNION ALL SELECT 'premise' AS table_name, count(*) AS row_count FROM premise

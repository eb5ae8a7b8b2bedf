WITH x AS (SELECT 'O1' AS check_id, count(*) AS offending_rows FROM customer_contact c WHERE c.customer_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM customer_master p WHERE p.customer_id = c.customer_id) UNION ALL SELECT 'O2' AS check_id, count(*) AS offending_rows FROM energy_account c WHERE c.customer_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM customer_master p WHERE p.customer_id = c.customer_id) UNION ALL SELECT 'O3' AS check_id, count(*) AS offending_rows FROM billing_account c WHERE c.energy_account_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM energy_account p WHERE p.energy_account_id = c.energy_account_id) UNION ALL SELECT 'O4' AS check_id, count(*) AS offending_rows FROM premise c WHERE c.energy_account_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM energy_account p WHERE p.energy_account_id = c.energy_account_id) UNION ALL SELECT 'O5' AS check_id, count(*) AS offending_rows FROM meter c WHERE c.premise_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM premise p WHERE p.premise_id = c.premise_id) UNION ALL SELECT 'O6' AS check_id, count(*) AS offending_rows FROM monthly_usage c WHERE c.energy_account_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM energy_account p WHERE p.energy_account_id = c.energy_account_id) UNION ALL SELECT 'O7' AS check_id, count(*) AS offending_rows FROM monthly_usage c WHERE c.premise_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM premise p WHERE p.premise_id = c.premise_id) UNION ALL SELECT 'O8' AS check_id, count(*) AS offending_rows FROM monthly_usage c WHERE c.meter_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM meter p WHERE p.meter_id = c.meter_id) UNION ALL SELECT 'O9' AS check_id, count(*) AS offending_rows FROM monthly_usage c WHERE c.rate_plan IS NOT NULL AND NOT EXISTS (SELECT 1 FROM code_value p WHERE p.code = c.rate_plan AND p.domain = 'RATE_PLAN') UNION ALL SELECT 'O10' AS check_id, count(*) AS offending_rows FROM energy_account c WHERE c.account_status IS NOT NULL AND NOT EXISTS (SELECT 1 FROM code_value p WHERE p.code = c.account_status AND p.domain = 'ACCT_STATUS') UNION ALL SELECT 'O11' AS check_id, count(*) AS offending_rows FROM customer_master c WHERE c.customer_type IS NOT NULL AND NOT EXISTS (SELECT 1 FROM code_value p WHERE p.code = c.customer_type AND p.domain = 'CUST_TYPE'))
SELECT check_id, CASE WHEN offending_rows > 0 THEN 'FAIL' ELSE 'PASS' END AS status, offending_rows FROM x

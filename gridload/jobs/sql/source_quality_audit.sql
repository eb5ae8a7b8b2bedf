WITH f0 AS (
WITH x AS (SELECT 'O1' AS check_id, count(*) AS offending_rows FROM customer_contact c WHERE c.customer_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM customer_master p WHERE p.customer_id = c.customer_id) UNION ALL SELECT 'O2' AS check_id, count(*) AS offending_rows FROM energy_account c WHERE c.customer_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM customer_master p WHERE p.customer_id = c.customer_id) UNION ALL SELECT 'O3' AS check_id, count(*) AS offending_rows FROM billing_account c WHERE c.energy_account_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM energy_account p WHERE p.energy_account_id = c.energy_account_id) UNION ALL SELECT 'O4' AS check_id, count(*) AS offending_rows FROM premise c WHERE c.energy_account_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM energy_account p WHERE p.energy_account_id = c.energy_account_id) UNION ALL SELECT 'O5' AS check_id, count(*) AS offending_rows FROM meter c WHERE c.premise_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM premise p WHERE p.premise_id = c.premise_id) UNION ALL SELECT 'O6' AS check_id, count(*) AS offending_rows FROM monthly_usage c WHERE c.energy_account_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM energy_account p WHERE p.energy_account_id = c.energy_account_id) UNION ALL SELECT 'O7' AS check_id, count(*) AS offending_rows FROM monthly_usage c WHERE c.premise_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM premise p WHERE p.premise_id = c.premise_id) UNION ALL SELECT 'O8' AS check_id, count(*) AS offending_rows FROM monthly_usage c WHERE c.meter_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM meter p WHERE p.meter_id = c.meter_id) UNION ALL SELECT 'O9' AS check_id, count(*) AS offending_rows FROM monthly_usage c WHERE c.rate_plan IS NOT NULL AND NOT EXISTS (SELECT 1 FROM code_value p WHERE p.code = c.rate_plan AND p.domain = 'RATE_PLAN') UNION ALL SELECT 'O10' AS check_id, count(*) AS offending_rows FROM energy_account c WHERE c.account_status IS NOT NULL AND NOT EXISTS (SELECT 1 FROM code_value p WHERE p.code = c.account_status AND p.domain = 'ACCT_STATUS') UNION ALL SELECT 'O11' AS check_id, count(*) AS offending_rows FROM customer_master c WHERE c.customer_type IS NOT NULL AND NOT EXISTS (SELECT 1 FROM code_value p WHERE p.code = c.customer_type AND p.domain = 'CUST_TYPE'))
SELECT check_id, CASE WHEN offending_rows > 0 THEN 'FAIL' ELSE 'PASS' END AS status, offending_rows FROM x
),
f1 AS (
WITH x AS (SELECT 'U1' AS check_id, count(*) AS offending_groups, COALESCE(sum(n), 0) AS offending_rows FROM (SELECT count(*) AS n FROM customer_master WHERE customer_id IS NOT NULL GROUP BY customer_id HAVING count(*) > 1) UNION ALL SELECT 'U2' AS check_id, count(*) AS offending_groups, COALESCE(sum(n), 0) AS offending_rows FROM (SELECT count(*) AS n FROM customer_contact WHERE contact_id IS NOT NULL GROUP BY contact_id HAVING count(*) > 1) UNION ALL SELECT 'U3' AS check_id, count(*) AS offending_groups, COALESCE(sum(n), 0) AS offending_rows FROM (SELECT count(*) AS n FROM energy_account WHERE energy_account_id IS NOT NULL GROUP BY energy_account_id HAVING count(*) > 1) UNION ALL SELECT 'U4' AS check_id, count(*) AS offending_groups, COALESCE(sum(n), 0) AS offending_rows FROM (SELECT count(*) AS n FROM energy_account WHERE account_number IS NOT NULL GROUP BY account_number HAVING count(*) > 1) UNION ALL SELECT 'U5' AS check_id, count(*) AS offending_groups, COALESCE(sum(n), 0) AS offending_rows FROM (SELECT count(*) AS n FROM billing_account WHERE billing_account_id IS NOT NULL GROUP BY billing_account_id HAVING count(*) > 1) UNION ALL SELECT 'U6' AS check_id, count(*) AS offending_groups, COALESCE(sum(n), 0) AS offending_rows FROM (SELECT count(*) AS n FROM premise WHERE premise_id IS NOT NULL GROUP BY premise_id HAVING count(*) > 1) UNION ALL SELECT 'U7' AS check_id, count(*) AS offending_groups, COALESCE(sum(n), 0) AS offending_rows FROM (SELECT count(*) AS n FROM meter WHERE meter_id IS NOT NULL GROUP BY meter_id HAVING count(*) > 1) UNION ALL SELECT 'U8' AS check_id, count(*) AS offending_groups, COALESCE(sum(n), 0) AS offending_rows FROM (SELECT count(*) AS n FROM meter WHERE meter_number IS NOT NULL GROUP BY meter_number HAVING count(*) > 1) UNION ALL SELECT 'U9' AS check_id, count(*) AS offending_groups, COALESCE(sum(n), 0) AS offending_rows FROM (SELECT count(*) AS n FROM monthly_usage WHERE usage_id IS NOT NULL GROUP BY usage_id HAVING count(*) > 1) UNION ALL SELECT 'U10' AS check_id, count(*) AS offending_groups, COALESCE(sum(n), 0) AS offending_rows FROM (SELECT count(*) AS n FROM monthly_usage WHERE energy_account_id IS NOT NULL AND billing_month IS NOT NULL GROUP BY energy_account_id, billing_month HAVING count(*) > 1) UNION ALL SELECT 'U11' AS check_id, count(*) AS offending_groups, COALESCE(sum(n), 0) AS offending_rows FROM (SELECT count(*) AS n FROM code_value WHERE domain IS NOT NULL AND code IS NOT NULL GROUP BY domain, code HAVING count(*) > 1))
SELECT check_id, offending_groups, offending_rows, CASE WHEN offending_groups > 0 THEN 'FAIL' ELSE 'PASS' END AS status FROM x
),
f2 AS (
WITH x AS (SELECT 'C_customer_master' AS check_id, count(*) FILTER (WHERE ((first_name) IS NULL OR regexp_full_match(first_name, '[ \t\n\r\f\v]*')) OR ((last_name) IS NULL OR regexp_full_match(last_name, '[ \t\n\r\f\v]*')) OR ((customer_type) IS NULL OR regexp_full_match(customer_type, '[ \t\n\r\f\v]*')) OR ((account_status) IS NULL OR regexp_full_match(account_status, '[ \t\n\r\f\v]*'))) AS offending_rows FROM customer_master UNION ALL SELECT 'C_customer_contact' AS check_id, count(*) FILTER (WHERE ((customer_id) IS NULL OR regexp_full_match(customer_id, '[ \t\n\r\f\v]*')) OR ((contact_type) IS NULL OR regexp_full_match(contact_type, '[ \t\n\r\f\v]*')) OR ((contact_value) IS NULL OR regexp_full_match(contact_value, '[ \t\n\r\f\v]*')) OR effective_date IS NULL) AS offending_rows FROM customer_contact UNION ALL SELECT 'C_energy_account' AS check_id, count(*) FILTER (WHERE ((customer_id) IS NULL OR regexp_full_match(customer_id, '[ \t\n\r\f\v]*')) OR ((account_number) IS NULL OR regexp_full_match(account_number, '[ \t\n\r\f\v]*')) OR ((account_status) IS NULL OR regexp_full_match(account_status, '[ \t\n\r\f\v]*')) OR ((rate_class) IS NULL OR regexp_full_match(rate_class, '[ \t\n\r\f\v]*')) OR open_date IS NULL) AS offending_rows FROM energy_account UNION ALL SELECT 'C_billing_account' AS check_id, count(*) FILTER (WHERE ((energy_account_id) IS NULL OR regexp_full_match(energy_account_id, '[ \t\n\r\f\v]*')) OR ((billing_account_nbr) IS NULL OR regexp_full_match(billing_account_nbr, '[ \t\n\r\f\v]*')) OR ((billing_cycle) IS NULL OR regexp_full_match(billing_cycle, '[ \t\n\r\f\v]*')) OR effective_date IS NULL) AS offending_rows FROM billing_account UNION ALL SELECT 'C_premise' AS check_id, count(*) FILTER (WHERE ((energy_account_id) IS NULL OR regexp_full_match(energy_account_id, '[ \t\n\r\f\v]*')) OR ((address_line1) IS NULL OR regexp_full_match(address_line1, '[ \t\n\r\f\v]*')) OR ((city) IS NULL OR regexp_full_match(city, '[ \t\n\r\f\v]*')) OR ((state_code) IS NULL OR regexp_full_match(state_code, '[ \t\n\r\f\v]*')) OR ((zip_code) IS NULL OR regexp_full_match(zip_code, '[ \t\n\r\f\v]*')) OR effective_date IS NULL) AS offending_rows FROM premise UNION ALL SELECT 'C_meter' AS check_id, count(*) FILTER (WHERE ((premise_id) IS NULL OR regexp_full_match(premise_id, '[ \t\n\r\f\v]*')) OR ((meter_number) IS NULL OR regexp_full_match(meter_number, '[ \t\n\r\f\v]*')) OR install_date IS NULL) AS offending_rows FROM meter UNION ALL SELECT 'C_monthly_usage' AS check_id, count(*) FILTER (WHERE ((energy_account_id) IS NULL OR regexp_full_match(energy_account_id, '[ \t\n\r\f\v]*')) OR ((premise_id) IS NULL OR regexp_full_match(premise_id, '[ \t\n\r\f\v]*')) OR ((meter_id) IS NULL OR regexp_full_match(meter_id, '[ \t\n\r\f\v]*')) OR ((billing_month) IS NULL OR regexp_full_match(billing_month, '[ \t\n\r\f\v]*')) OR bill_start_date IS NULL OR bill_end_date IS NULL OR billing_days IS NULL OR kwh_usage IS NULL OR ((rate_plan) IS NULL OR regexp_full_match(rate_plan, '[ \t\n\r\f\v]*'))) AS offending_rows FROM monthly_usage UNION ALL SELECT 'C_ACTIVE_PREMISE', count(*) FROM energy_account a WHERE a.account_status = 'ACTIVE' AND NOT EXISTS (SELECT 1 FROM premise p WHERE p.energy_account_id = a.energy_account_id AND (p.end_date IS NULL OR p.end_date >= DATE '2024-12-31')) UNION ALL SELECT 'C_ACTIVE_BILLING', count(*) FROM energy_account a WHERE a.account_status = 'ACTIVE' AND NOT EXISTS (SELECT 1 FROM billing_account p WHERE p.energy_account_id = a.energy_account_id AND (p.end_date IS NULL OR p.end_date >= DATE '2024-12-31')) UNION ALL SELECT 'C_CLOSED_DATE', count(*) FROM energy_account WHERE account_status = 'CLOSED' AND close_date IS NULL)
SELECT check_id, offending_rows, CASE WHEN offending_rows > 0 THEN 'FAIL' ELSE 'PASS' END AS status FROM x
),
f3 AS (
WITH x AS (SELECT 'D1' AS check_id, count(*) FILTER (WHERE customer_type NOT IN ('RESIDENTIAL', 'COMMERCIAL', 'INDUSTRIAL')) AS offending_rows FROM customer_master UNION ALL SELECT 'D2' AS check_id, count(*) FILTER (WHERE account_status NOT IN ('ACTIVE', 'INACTIVE', 'PENDING', 'CLOSED', 'SUSPENDED')) AS offending_rows FROM customer_master UNION ALL SELECT 'D3' AS check_id, count(*) FILTER (WHERE account_status NOT IN ('ACTIVE', 'INACTIVE', 'PENDING', 'CLOSED', 'SUSPENDED')) AS offending_rows FROM energy_account UNION ALL SELECT 'D4' AS check_id, count(*) FILTER (WHERE contact_type NOT IN ('EMAIL', 'PHONE', 'MAILING_ADDRESS')) AS offending_rows FROM customer_contact UNION ALL SELECT 'D5' AS check_id, count(*) FILTER (WHERE meter_type NOT IN ('ANALOG', 'SMART', 'AMI')) AS offending_rows FROM meter UNION ALL SELECT 'D6' AS check_id, count(*) FILTER (WHERE read_type NOT IN ('ACTUAL', 'ESTIMATED')) AS offending_rows FROM monthly_usage UNION ALL SELECT 'D7' AS check_id, count(*) FILTER (WHERE NOT regexp_full_match(billing_month, '[0-9]{4}-(0[1-9]|1[0-2])')) AS offending_rows FROM monthly_usage UNION ALL SELECT 'D8' AS check_id, count(*) FILTER (WHERE NOT regexp_full_match(state_code, '[A-Z]{2}')) AS offending_rows FROM premise UNION ALL SELECT 'D9' AS check_id, count(*) FILTER (WHERE NOT regexp_full_match(zip_code, '[0-9]{5}(-[0-9]{4})?')) AS offending_rows FROM premise UNION ALL SELECT 'D10' AS check_id, count(*) FILTER (WHERE NOT regexp_full_match(billing_cycle, '0[1-9]|1[0-9]|20')) AS offending_rows FROM billing_account UNION ALL SELECT 'D11' AS check_id, count(*) FILTER (WHERE length(preferred_language) > 10) AS offending_rows FROM customer_master)
SELECT check_id, offending_rows, CASE WHEN offending_rows > 0 THEN 'FAIL' ELSE 'PASS' END AS status FROM x
),
f4 AS (
WITH x AS (SELECT 'R1' AS check_id, count(*) FILTER (WHERE kwh_usage < 0) AS offending_rows FROM monthly_usage UNION ALL SELECT 'R2' AS check_id, count(*) FILTER (WHERE peak_demand_kw < 0) AS offending_rows FROM monthly_usage UNION ALL SELECT 'R3' AS check_id, count(*) FILTER (WHERE curr_meter_reading < prev_meter_reading) AS offending_rows FROM monthly_usage UNION ALL SELECT 'R4' AS check_id, count(*) FILTER (WHERE bill_end_date < bill_start_date) AS offending_rows FROM monthly_usage UNION ALL SELECT 'R5' AS check_id, count(*) FILTER (WHERE billing_days < 1 OR billing_days > 45) AS offending_rows FROM monthly_usage UNION ALL SELECT 'R6' AS check_id, count(*) FILTER (WHERE updated_at < created_at) AS offending_rows FROM monthly_usage UNION ALL SELECT 'R7' AS check_id, count(*) FILTER (WHERE updated_at < created_at) AS offending_rows FROM customer_master UNION ALL SELECT 'R8' AS check_id, count(*) FILTER (WHERE updated_at < created_at) AS offending_rows FROM energy_account UNION ALL SELECT 'R9' AS check_id, count(*) FILTER (WHERE close_date < open_date) AS offending_rows FROM energy_account)
SELECT check_id, offending_rows, CASE WHEN offending_rows > 0 THEN 'FAIL' ELSE 'PASS' END AS status FROM x
),
f5 AS (
WITH x AS (
    SELECT 'K1' AS check_id, count(*) AS offending_parents FROM (SELECT DISTINCT customer_id FROM customer_master) c
    WHERE (SELECT count(*) FROM customer_contact k WHERE k.customer_id = c.customer_id AND k.contact_type = 'EMAIL'
           AND k.is_primary IS TRUE AND (k.end_date IS NULL OR k.end_date >= DATE '2024-12-31')) > 1
    UNION ALL
    SELECT 'K2', count(*) FROM (SELECT DISTINCT premise_id FROM premise) p
    WHERE (SELECT count(*) FROM meter m WHERE m.premise_id = p.premise_id AND m.is_active IS TRUE
           AND (m.removal_date IS NULL OR m.removal_date >= DATE '2024-12-31')) > 1
    UNION ALL
    SELECT 'K3', count(*) FROM (SELECT DISTINCT customer_id FROM customer_master WHERE customer_id IS NOT NULL) c
    WHERE NOT EXISTS (SELECT 1 FROM energy_account a WHERE a.customer_id = c.customer_id)
    UNION ALL
    SELECT 'K4', count(*) FROM (SELECT DISTINCT energy_account_id FROM energy_account
                                WHERE account_status = 'ACTIVE' AND energy_account_id IS NOT NULL) a
    WHERE NOT EXISTS (SELECT 1 FROM monthly_usage u WHERE u.energy_account_id = a.energy_account_id))
SELECT check_id, offending_parents, CASE WHEN offending_parents > 0 THEN 'FAIL' ELSE 'PASS' END AS status FROM x
), audit AS (
SELECT check_id, 'ORPHAN' AS family, status, offending_rows AS offending FROM f0
UNION ALL
SELECT check_id, 'UNIQUE' AS family, status, offending_groups AS offending FROM f1
UNION ALL
SELECT check_id, 'COMPLETENESS' AS family, status, offending_rows AS offending FROM f2
UNION ALL
SELECT check_id, 'DOMAIN' AS family, status, offending_rows AS offending FROM f3
UNION ALL
SELECT check_id, 'RANGE' AS family, status, offending_rows AS offending FROM f4
UNION ALL
SELECT check_id, 'CARDINALITY' AS family, status, offending_parents AS offending FROM f5)
SELECT * FROM audit

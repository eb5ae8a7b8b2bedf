WITH x AS (SELECT 'C_customer_master' AS check_id, count(*) FILTER (WHERE ((first_name) IS NULL OR regexp_full_match(first_name, '[ \t\n\r\f\v]*')) OR ((last_name) IS NULL OR regexp_full_match(last_name, '[ \t\n\r\f\v]*')) OR ((customer_type) IS NULL OR regexp_full_match(customer_type, '[ \t\n\r\f\v]*')) OR ((account_status) IS NULL OR regexp_full_match(account_status, '[ \t\n\r\f\v]*'))) AS offending_rows FROM customer_master UNION ALL SELECT 'C_customer_contact' AS check_id, count(*) FILTER (WHERE ((customer_id) IS NULL OR regexp_full_match(customer_id, '[ \t\n\r\f\v]*')) OR ((contact_type) IS NULL OR regexp_full_match(contact_type, '[ \t\n\r\f\v]*')) OR ((contact_value) IS NULL OR regexp_full_match(contact_value, '[ \t\n\r\f\v]*')) OR effective_date IS NULL) AS offending_rows FROM customer_contact UNION ALL SELECT 'C_energy_account' AS check_id, count(*) FILTER (WHERE ((customer_id) IS NULL OR regexp_full_match(customer_id, '[ \t\n\r\f\v]*')) OR ((account_number) IS NULL OR regexp_full_match(account_number, '[ \t\n\r\f\v]*')) OR ((account_status) IS NULL OR regexp_full_match(account_status, '[ \t\n\r\f\v]*')) OR ((rate_class) IS NULL OR regexp_full_match(rate_class, '[ \t\n\r\f\v]*')) OR open_date IS NULL) AS offending_rows FROM energy_account UNION ALL SELECT 'C_billing_account' AS check_id, count(*) FILTER (WHERE ((energy_account_id) IS NULL OR regexp_full_match(energy_account_id, '[ \t\n\r\f\v]*')) OR ((billing_account_nbr) IS NULL OR regexp_full_match(billing_account_nbr, '[ \t\n\r\f\v]*')) OR ((billing_cycle) IS NULL OR regexp_full_match(billing_cycle, '[ \t\n\r\f\v]*')) OR effective_date IS NULL) AS offending_rows FROM billing_account UNION ALL SELECT 'C_premise' AS check_id, count(*) FILTER (WHERE ((energy_account_id) IS NULL OR regexp_full_match(energy_account_id, '[ \t\n\r\f\v]*')) OR ((address_line1) IS NULL OR regexp_full_match(address_line1, '[ \t\n\r\f\v]*')) OR ((city) IS NULL OR regexp_full_match(city, '[ \t\n\r\f\v]*')) OR ((state_code) IS NULL OR regexp_full_match(state_code, '[ \t\n\r\f\v]*')) OR ((zip_code) IS NULL OR regexp_full_match(zip_code, '[ \t\n\r\f\v]*')) OR effective_date IS NULL) AS offending_rows FROM premise UNION ALL SELECT 'C_meter' AS check_id, count(*) FILTER (WHERE ((premise_id) IS NULL OR regexp_full_match(premise_id, '[ \t\n\r\f\v]*')) OR ((meter_number) IS NULL OR regexp_full_match(meter_number, '[ \t\n\r\f\v]*')) OR install_date IS NULL) AS offending_rows FROM meter UNION ALL SELECT 'C_monthly_usage' AS check_id, count(*) FILTER (WHERE ((energy_account_id) IS NULL OR regexp_full_match(energy_account_id, '[ \t\n\r\f\v]*')) OR ((premise_id) IS NULL OR regexp_full_match(premise_id, '[ \t\n\r\f\v]*')) OR ((meter_id) IS NULL OR regexp_full_match(meter_id, '[ \t\n\r\f\v]*')) OR ((billing_month) IS NULL OR regexp_full_match(billing_month, '[ \t\n\r\f\v]*')) OR bill_start_date IS NULL OR bill_end_date IS NULL OR billing_days IS NULL OR kwh_usage IS NULL OR ((rate_plan) IS NULL OR regexp_full_match(rate_plan, '[ \t\n\r\f\v]*'))) AS offending_rows FROM monthly_usage UNION ALL SELECT 'C_ACTIVE_PREMISE', count(*) FROM energy_account a WHERE a.account_status = 'ACTIVE' AND NOT EXISTS (SELECT 1 FROM premise p WHERE p.energy_account_id = a.energy_account_id AND (p.end_date IS NULL OR p.end_date >= DATE '2024-12-31')) UNION ALL SELECT 'C_ACTIVE_BILLING', count(*) FROM energy_account a WHERE a.account_status = 'ACTIVE' AND NOT EXISTS (SELECT 1 FROM billing_account p WHERE p.energy_account_id = a.energy_account_id AND (p.end_date IS NULL OR p.end_date >= DATE '2024-12-31')) UNION ALL SELECT 'C_CLOSED_DATE', count(*) FROM energy_account WHERE account_status = 'CLOSED' AND close_date IS NULL)
SELECT check_id, offending_rows, CASE WHEN offending_rows > 0 THEN 'FAIL' ELSE 'PASS' END AS status FROM x

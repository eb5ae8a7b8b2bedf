WITH x AS (SELECT 'D1' AS check_id, count(*) FILTER (WHERE customer_type NOT IN ('RESIDENTIAL', 'COMMERCIAL', 'INDUSTRIAL')) AS offending_rows FROM customer_master UNION ALL SELECT 'D2' AS check_id, count(*) FILTER (WHERE account_status NOT IN ('ACTIVE', 'INACTIVE', 'PENDING', 'CLOSED', 'SUSPENDED')) AS offending_rows FROM customer_master UNION ALL SELECT 'D3' AS check_id, count(*) FILTER (WHERE account_status NOT IN ('ACTIVE', 'INACTIVE', 'PENDING', 'CLOSED', 'SUSPENDED')) AS offending_rows FROM energy_account UNION ALL SELECT 'D4' AS check_id, count(*) FILTER (WHERE contact_type NOT IN ('EMAIL', 'PHONE', 'MAILING_ADDRESS')) AS offending_rows FROM customer_contact UNION ALL SELECT 'D5' AS check_id, count(*) FILTER (WHERE meter_type NOT IN ('ANALOG', 'SMART', 'AMI')) AS offending_rows FROM meter UNION ALL SELECT 'D6' AS check_id, count(*) FILTER (WHERE read_type NOT IN ('ACTUAL', 'ESTIMATED')) AS offending_rows FROM monthly_usage UNION ALL SELECT 'D7' AS check_id, count(*) FILTER (WHERE NOT regexp_full_match(billing_month, '[0-9]{4}-(0[1-9]|1[0-2])')) AS offending_rows FROM monthly_usage UNION ALL SELECT 'D8' AS check_id, count(*) FILTER (WHERE NOT regexp_full_match(state_code, '[A-Z]{2}')) AS offending_rows FROM premise UNION ALL SELECT 'D9' AS check_id, count(*) FILTER (WHERE NOT regexp_full_match(zip_code, '[0-9]{5}(-[0-9]{4})?')) AS offending_rows FROM premise UNION ALL SELECT 'D10' AS check_id, count(*) FILTER (WHERE NOT regexp_full_match(billing_cycle, '0[1-9]|1[0-9]|20')) AS offending_rows FROM billing_account UNION ALL SELECT 'D11' AS check_id, count(*) FILTER (WHERE length(preferred_language) > 10) AS offending_rows FROM customer_master)
SELECT check_id, offending_rows, CASE WHEN offending_rows > 0 THEN 'FAIL' ELSE 'PASS' END AS status FROM x

WITH x AS (SELECT 'R1' AS check_id, count(*) FILTER (WHERE kwh_usage < 0) AS offending_rows FROM monthly_usage UNION ALL SELECT 'R2' AS check_id, count(*) FILTER (WHERE peak_demand_kw < 0) AS offending_rows FROM monthly_usage UNION ALL SELECT 'R3' AS check_id, count(*) FILTER (WHERE curr_meter_reading < prev_meter_reading) AS offending_rows FROM monthly_usage UNION ALL SELECT 'R4' AS check_id, count(*) FILTER (WHERE bill_end_date < bill_start_date) AS offending_rows FROM monthly_usage UNION ALL SELECT 'R5' AS check_id, count(*) FILTER (WHERE billing_days < 1 OR billing_days > 45) AS offending_rows FROM monthly_usage UNION ALL SELECT 'R6' AS check_id, count(*) FILTER (WHERE updated_at < created_at) AS offending_rows FROM monthly_usage UNION ALL SELECT 'R7' AS check_id, count(*) FILTER (WHERE updated_at < created_at) AS offending_rows FROM customer_master UNION ALL SELECT 'R8' AS check_id, count(*) FILTER (WHERE updated_at < created_at) AS offending_rows FROM energy_account UNION ALL SELECT 'R9' AS check_id, count(*) FILTER (WHERE close_date < open_date) AS offending_rows FROM energy_account)
SELECT check_id, offending_rows, CASE WHEN offending_rows > 0 THEN 'FAIL' ELSE 'PASS' END AS status FROM x

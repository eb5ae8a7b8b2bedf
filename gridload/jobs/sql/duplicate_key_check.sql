WITH x AS (SELECT 'U1' AS check_id, count(*) AS offending_groups, COALESCE(sum(n), 0) AS offending_rows FROM (SELECT count(*) AS n FROM customer_master WHERE customer_id IS NOT NULL GROUP BY customer_id HAVING count(*) > 1) UNION ALL SELECT 'U2' AS check_id, count(*) AS offending_groups, COALESCE(sum(n), 0) AS offending_rows FROM (SELECT count(*) AS n FROM customer_contact WHERE contact_id IS NOT NULL GROUP BY contact_id HAVING count(*) > 1) UNION ALL SELECT 'U3' AS check_id, count(*) AS offending_groups, COALESCE(sum(n), 0) AS offending_rows FROM (SELECT count(*) AS n FROM energy_account WHERE energy_account_id IS NOT NULL GROUP BY energy_account_id HAVING count(*) > 1) UNION ALL SELECT 'U4' AS check_id, count(*) AS offending_groups, COALESCE(sum(n), 0) AS offending_rows FROM (SELECT count(*) AS n FROM energy_account WHERE account_number IS NOT NULL GROUP BY account_number HAVING count(*) > 1) UNION ALL SELECT 'U5' AS check_id, count(*) AS offending_groups, COALESCE(sum(n), 0) AS offending_rows FROM (SELECT count(*) AS n FROM billing_account WHERE billing_account_id IS NOT NULL GROUP BY billing_account_id HAVING count(*) > 1) UNION ALL SELECT 'U6' AS check_id, count(*) AS offending_groups, COALESCE(sum(n), 0) AS offending_rows FROM (SELECT count(*) AS n FROM premise WHERE premise_id IS NOT NULL GROUP BY premise_id HAVING count(*) > 1) UNION ALL SELECT 'U7' AS check_id, count(*) AS offending_groups, COALESCE(sum(n), 0) AS offending_rows FROM (SELECT count(*) AS n FROM meter WHERE meter_id IS NOT NULL GROUP BY meter_id HAVING count(*) > 1) UNION ALL SELECT 'U8' AS check_id, count(*) AS offending_groups, COALESCE(sum(n), 0) AS offending_rows FROM (SELECT count(*) AS n FROM meter WHERE meter_number IS NOT NULL GROUP BY meter_number HAVING count(*) > 1) UNION ALL SELECT 'U9' AS check_id, count(*) AS offending_groups, COALESCE(sum(n), 0) AS offending_rows FROM (SELECT count(*) AS n FROM monthly_usage WHERE usage_id IS NOT NULL GROUP BY usage_id HAVING count(*) > 1) UNION ALL SELECT 'U10' AS check_id, count(*) AS offending_groups, COALESCE(sum(n), 0) AS offending_rows FROM (SELECT count(*) AS n FROM monthly_usage WHERE energy_account_id IS NOT NULL AND billing_month IS NOT NULL GROUP BY energy_account_id, billing_month HAVING count(*) > 1) UNION ALL SELECT 'U11' AS check_id, count(*) AS offending_groups, COALESCE(sum(n), 0) AS offending_rows FROM (SELECT count(*) AS n FROM code_value WHERE domain IS NOT NULL AND code IS NOT NULL GROUP BY domain, code HAVING count(*) > 1))
SELECT check_id, offending_groups, offending_rows, CASE WHEN offending_groups > 0 THEN 'FAIL' ELSE 'PASS' END AS status FROM x

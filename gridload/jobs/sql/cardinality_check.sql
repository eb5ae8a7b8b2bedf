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

SELECT a.energy_account_id, a.customer_id,
    EXISTS (SELECT 1 FROM customer_master c WHERE c.customer_id = a.customer_id) AS has_parent,
    CASE WHEN EXISTS (SELECT 1 FROM customer_master c WHERE c.customer_id = a.customer_id) THEN NULL ELSE 'VAL-FK-001' END AS error_code
FROM energy_account a

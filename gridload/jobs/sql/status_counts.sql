SELECT 'CUSTOMER' AS entity, count(*) FILTER (WHERE account_status IS DISTINCT FROM 'INACTIVE') AS active_count,
    count(*) FILTER (WHERE account_status = 'INACTIVE') AS inactive_count FROM customer_master
UNION ALL
SELECT 'ENERGY_ACCOUNT', count(*) FILTER (WHERE account_status = 'ACTIVE'),
    count(*) FILTER (WHERE account_status IS DISTINCT FROM 'ACTIVE') FROM energy_account

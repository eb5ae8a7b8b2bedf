SELECT a.energy_account_id, c.account_status AS customer_status, a.account_status,
    CASE WHEN c.account_status IN ('CLO', 'CLOSED') OR a.account_status IN ('CLO', 'CLOSED') THEN 'CLOSED'
         WHEN c.account_status IN ('INA', 'INACTIVE', 'SUS', 'DIS') OR a.account_status IN ('INA', 'INACTIVE', 'SUS', 'DIS') THEN 'INACTIVE'
         WHEN c.account_status IN ('PND', 'PENDING') THEN 'PENDING' ELSE 'ACTIVE' END AS combined_status,
    CASE WHEN a.close_date < DATE '2024-12-31' OR c.account_status IS NULL
              OR c.account_status NOT IN ('ACT', 'ACTIVE', 'PND', 'PENDING') THEN 0 ELSE 1 END AS is_active
FROM energy_account a JOIN customer_master c ON a.customer_id = c.customer_id

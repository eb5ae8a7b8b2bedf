WITH accounts AS (
    SELECT energy_account_id, min(COALESCE(updated_at, TIMESTAMPTZ '1970-01-01 00:00:00+00')) AS known_at
    FROM energy_account GROUP BY energy_account_id
), judged AS (
    SELECT u.usage_id, u.energy_account_id, u.created_at,
        CASE WHEN a.energy_account_id IS NULL THEN 'QUARANTINED'
             WHEN u.created_at IS NULL OR a.known_at <= u.created_at THEN 'LOADED'
             WHEN a.known_at <= u.created_at + INTERVAL 720 HOUR THEN 'WAITED'
             ELSE 'QUARANTINED' END AS outcome
    FROM monthly_usage u LEFT JOIN accounts a ON u.energy_account_id = a.energy_account_id
)
SELECT usage_id, energy_account_id, created_at, outcome,
    CASE WHEN outcome = 'QUARANTINED' THEN 'VAL-FK-001' END AS error_code
FROM judged

WITH combos AS (
    SELECT a.energy_account_id, p.premise_id, m.meter_id FROM energy_account a
    JOIN premise p ON p.energy_account_id = a.energy_account_id AND p.end_date IS NULL
    JOIN meter m ON m.premise_id = p.premise_id AND m.is_active IS TRUE
    WHERE a.account_status = 'ACTIVE'
), cohort AS (SELECT DISTINCT energy_account_id FROM combos), classed AS (
    SELECT u.*, CASE WHEN u.is_correction IS TRUE THEN 'PROTECTED'
        WHEN u.energy_account_id IN (SELECT energy_account_id FROM cohort) THEN 'IN_COHORT' ELSE 'STRAY' END AS row_class
    FROM monthly_usage u WHERE u.billing_month = '2024-11')
SELECT usage_id, energy_account_id, billing_month, kwh_usage, created_at, updated_at FROM monthly_usage
WHERE billing_month IS DISTINCT FROM '2024-11'
UNION ALL
SELECT usage_id, energy_account_id, billing_month, kwh_usage, created_at, updated_at FROM classed WHERE row_class <> 'STRAY'

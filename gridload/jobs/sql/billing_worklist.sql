WITH combos AS (
    SELECT a.energy_account_id, p.premise_id, m.meter_id FROM energy_account a
    JOIN premise p ON p.energy_account_id = a.energy_account_id AND p.end_date IS NULL
    JOIN meter m ON m.premise_id = p.premise_id AND m.is_active IS TRUE
    WHERE a.account_status = 'ACTIVE'
), months AS (SELECT * FROM (VALUES ('2024-11'), ('2024-12'), ('2025-01')) v(billing_month))
SELECT c.energy_account_id, c.premise_id, c.meter_id, mo.billing_month,
    CAST(mo.billing_month || '-01' AS DATE) AS bill_start_date,
    last_day(CAST(mo.billing_month || '-01' AS DATE)) AS bill_end_date,
    CAST(day(last_day(CAST(mo.billing_month || '-01' AS DATE))) AS INTEGER) AS billing_days
FROM combos c CROSS JOIN months mo
WHERE NOT EXISTS (SELECT 1 FROM monthly_usage u WHERE u.energy_account_id = c.energy_account_id AND u.billing_month = mo.billing_month)

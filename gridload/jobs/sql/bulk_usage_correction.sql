WITH tagged AS (
    SELECT *, COALESCE(billing_month = '2024-11' AND NOT is_correction
        AND updated_at < TIMESTAMPTZ '2025-01-09 23:55:00+00', FALSE) AS due,
        round(kwh_usage * 0.98::DECIMAL(3,2), 3) AS reread
    FROM monthly_usage)
SELECT usage_id, energy_account_id, billing_month,
    CASE WHEN due THEN reread ELSE kwh_usage END AS kwh_usage,
    CASE WHEN due THEN reread ELSE kwh_adjusted END AS kwh_adjusted, total_billed,
    CASE WHEN due THEN TRUE ELSE is_correction END AS is_correction,
    CASE WHEN due THEN 'METER_REREAD_CORRECTION' ELSE correction_reason END AS correction_reason, created_at,
    CASE WHEN due THEN TIMESTAMPTZ '2025-01-10 00:00:00+00' ELSE updated_at END AS updated_at
FROM tagged

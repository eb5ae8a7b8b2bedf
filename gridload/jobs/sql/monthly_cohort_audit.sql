WITH combos AS (
    SELECT a.energy_account_id, p.premise_id, m.meter_id FROM energy_account a
    JOIN premise p ON p.energy_account_id = a.energy_account_id AND p.end_date IS NULL
    JOIN meter m ON m.premise_id = p.premise_id AND m.is_active IS TRUE
    WHERE a.account_status = 'ACTIVE'
), cohort AS (SELECT DISTINCT energy_account_id FROM combos), classed AS (
    SELECT u.*, CASE WHEN u.is_correction IS TRUE THEN 'PROTECTED'
        WHEN u.energy_account_id IN (SELECT energy_account_id FROM cohort) THEN 'IN_COHORT' ELSE 'STRAY' END AS row_class
    FROM monthly_usage u WHERE u.billing_month = '2024-11'), dup AS (
    SELECT row_class, count(*) AS duplicate_keys FROM (
        SELECT row_class, usage_id FROM classed WHERE usage_id IS NOT NULL GROUP BY row_class, usage_id HAVING count(*) > 1)
    GROUP BY row_class)
SELECT c.row_class, count(*) AS rows, count(DISTINCT energy_account_id) AS accounts,
    CAST(COALESCE(sum(kwh_usage), 0) AS DECIMAL(22,3)) AS kwh, COALESCE(max(d.duplicate_keys), 0) AS duplicate_keys
FROM classed c LEFT JOIN dup d ON c.row_class = d.row_class GROUP BY c.row_class

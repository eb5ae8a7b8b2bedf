WITH rate_codes AS (
    SELECT code AS rate_plan, CASE WHEN json_valid(attributes) THEN attributes END AS j
    FROM code_value WHERE domain = 'RATE_PLAN' AND is_active IS TRUE
), tariff AS (
    SELECT rate_plan,
        CASE WHEN json_type(j, '$.fixed') IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'VARCHAR')
             THEN TRY_CAST(json_extract_string(j, '$.fixed') AS DECIMAL(10,2)) END AS fixed_rate,
        CASE WHEN json_type(j, '$.energy') IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'VARCHAR')
             THEN TRY_CAST(json_extract_string(j, '$.energy') AS DECIMAL(10,6)) END AS energy_rate_per_kwh,
        CASE WHEN json_type(j, '$.demand') IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'VARCHAR')
             THEN TRY_CAST(json_extract_string(j, '$.demand') AS DECIMAL(10,6)) END AS demand_rate_per_kw,
        CASE WHEN json_type(j, '$.tax') IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'VARCHAR')
             THEN TRY_CAST(json_extract_string(j, '$.tax') AS DECIMAL(10,6)) END AS tax_rate
    FROM rate_codes
), priced AS (
    SELECT u.*, t.fixed_rate, t.energy_rate_per_kwh, t.demand_rate_per_kw, t.tax_rate,
        CAST(t.fixed_rate AS DECIMAL(12,2)) AS calc_fixed_charge,
        CAST(ROUND(u.kwh_usage * t.energy_rate_per_kwh, 2) AS DECIMAL(12,2)) AS calc_energy_charge,
        COALESCE(CAST(ROUND(u.peak_demand_kw * t.demand_rate_per_kw, 2) AS DECIMAL(12,2)), 0) AS calc_demand_charge
    FROM monthly_usage u LEFT JOIN tariff t ON u.rate_plan = t.rate_plan
), subtotal AS (
    SELECT *, CAST(calc_fixed_charge + calc_energy_charge + calc_demand_charge AS DECIMAL(12,2)) AS calc_subtotal
    FROM priced
), taxed AS (
    SELECT *, CAST(ROUND(calc_subtotal * tax_rate, 2) AS DECIMAL(12,2)) AS calc_tax_amount FROM subtotal
), usage_export AS (
    SELECT usage_id, energy_account_id, premise_id, meter_id, billing_month, bill_start_date, bill_end_date,
        billing_days, kwh_usage, COALESCE(kwh_adjusted, kwh_usage) AS kwh_effective, peak_demand_kw,
        prev_meter_reading, curr_meter_reading, read_type, rate_plan, fixed_rate, energy_rate_per_kwh,
        demand_rate_per_kw, tax_rate, calc_fixed_charge, calc_energy_charge, calc_demand_charge, calc_subtotal,
        calc_tax_amount, CAST(calc_subtotal + calc_tax_amount AS DECIMAL(12,2)) AS calc_total_billed,
        CASE WHEN read_type = 'ESTIMATED' THEN 'ESTIMATED' WHEN is_correction IS TRUE THEN 'CORRECTED'
             ELSE 'ACTUAL' END AS usage_quality_status,
        is_correction, correction_reason, created_at, updated_at, total_billed
    FROM taxed
), usage_validation AS (
    SELECT *, CASE
        WHEN ((usage_id) IS NULL OR regexp_full_match(usage_id, '[ \t\n\r\f\v]*')) THEN 'USG_MISSING_ID'
        WHEN ((energy_account_id) IS NULL OR regexp_full_match(energy_account_id, '[ \t\n\r\f\v]*')) THEN 'USG_MISSING_EA_ID'
        WHEN ((meter_id) IS NULL OR regexp_full_match(meter_id, '[ \t\n\r\f\v]*')) THEN 'USG_MISSING_METER_ID'
        WHEN ((billing_month) IS NULL OR regexp_full_match(billing_month, '[ \t\n\r\f\v]*')) THEN 'USG_MISSING_BILLING_MONTH'
        WHEN bill_start_date IS NULL THEN 'USG_MISSING_BILL_START'
        WHEN bill_end_date IS NULL THEN 'USG_MISSING_BILL_END'
        WHEN bill_end_date < bill_start_date THEN 'USG_BILL_DATE_INVALID'
        WHEN billing_days IS NULL OR billing_days <= 0 THEN 'USG_INVALID_BILLING_DAYS'
        WHEN kwh_usage IS NULL THEN 'USG_MISSING_KWH'
        WHEN kwh_usage < 0 THEN 'USG_NEGATIVE_KWH'
        WHEN peak_demand_kw < 0 THEN 'USG_NEGATIVE_KW'
        WHEN ((rate_plan) IS NULL OR regexp_full_match(rate_plan, '[ \t\n\r\f\v]*')) THEN 'USG_MISSING_RATE_PLAN'
        WHEN fixed_rate IS NULL THEN 'USG_MISSING_FIXED_RATE'
        WHEN energy_rate_per_kwh IS NULL THEN 'USG_MISSING_ENERGY_RATE'
        WHEN calc_total_billed IS NULL THEN 'USG_NULL_TOTAL_BILLED'
        WHEN calc_total_billed < 0 THEN 'USG_NEGATIVE_TOTAL_BILLED'
    END AS error_code
    FROM usage_export
), validated AS (
    SELECT *, error_code IS NULL AS accepted FROM usage_validation
)
SELECT billing_month, rate_plan, count(*) AS rows, count(*) FILTER (WHERE accepted) AS accepted,
    count(*) FILTER (WHERE NOT accepted) AS rejected,
    CAST(COALESCE(sum(kwh_usage) FILTER (WHERE accepted), 0) AS DECIMAL(22,3)) AS kwh,
    CAST(COALESCE(sum(calc_total_billed) FILTER (WHERE accepted), 0) AS DECIMAL(22,2)) AS billed
FROM validated GROUP BY billing_month, rate_plan

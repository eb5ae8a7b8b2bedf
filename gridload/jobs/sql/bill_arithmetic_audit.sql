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
), x AS (
    SELECT 'B1' AS check_id, count(*) FILTER (WHERE abs(calc_total_billed - (calc_subtotal + calc_tax_amount)) > 0.01) AS offending_rows FROM usage_export
    UNION ALL SELECT 'B2', count(*) FILTER (WHERE abs(calc_subtotal - (calc_fixed_charge + calc_energy_charge + calc_demand_charge)) > 0.01) FROM usage_export
    UNION ALL SELECT 'B3', count(*) FILTER (WHERE COALESCE(fixed_rate < 0, FALSE) OR COALESCE(energy_rate_per_kwh < 0, FALSE) OR COALESCE(demand_rate_per_kw < 0, FALSE) OR COALESCE(tax_rate < 0, FALSE) OR COALESCE(calc_fixed_charge < 0, FALSE) OR COALESCE(calc_energy_charge < 0, FALSE) OR COALESCE(calc_demand_charge < 0, FALSE) OR COALESCE(calc_subtotal < 0, FALSE) OR COALESCE(calc_tax_amount < 0, FALSE) OR COALESCE(calc_total_billed < 0, FALSE)) FROM usage_export
    UNION ALL SELECT 'B4', count(*) FILTER (WHERE calc_demand_charge <> 0 AND demand_rate_per_kw IS NULL) FROM usage_export
    UNION ALL SELECT 'B5', count(*) FILTER (WHERE abs(total_billed - calc_total_billed) > 0.05) FROM usage_export)
SELECT check_id, offending_rows, CASE WHEN offending_rows > 0 THEN 'FAIL' ELSE 'PASS' END AS status FROM x

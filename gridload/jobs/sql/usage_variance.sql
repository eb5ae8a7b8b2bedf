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
), t AS (SELECT *, TRUE AS known FROM tariff), j AS (
    SELECT u.*, t.fixed_rate, t.energy_rate_per_kwh, t.demand_rate_per_kw, t.tax_rate, t.known,
        CAST(u.curr_meter_reading - u.prev_meter_reading AS DECIMAL(13,3)) AS reading_kwh
    FROM monthly_usage u LEFT JOIN t ON u.rate_plan = t.rate_plan
), e AS (
    SELECT *, ROUND(ROUND(ROUND(COALESCE(fixed_rate, 0), 2) + ROUND(kwh_usage * COALESCE(energy_rate_per_kwh, 0), 2)
        + ROUND(COALESCE(peak_demand_kw, 0) * COALESCE(demand_rate_per_kw, 0), 2), 2) * (1 + COALESCE(tax_rate, 0)), 2) AS expected,
        CASE WHEN abs(reading_kwh - kwh_usage) > 0.001 THEN 'Y' ELSE 'N' END AS mismatch FROM j)
SELECT usage_id, CAST(date_diff('day', bill_start_date, bill_end_date) + 1 AS INTEGER) AS billing_days_calc, reading_kwh, mismatch,
    CAST(total_billed - expected AS DECIMAL(14,2)) AS bill_variance,
    CASE WHEN kwh_usage < 0 THEN 'FAIL_NEG_KWH' WHEN peak_demand_kw < 0 THEN 'FAIL_NEG_KW'
         WHEN bill_end_date <= bill_start_date THEN 'FAIL_DATE_ORDER' WHEN known IS NULL THEN 'FAIL_UNKNOWN_RATE'
         WHEN mismatch = 'Y' THEN 'WARN_KWH_MISMATCH' ELSE 'PASS' END AS grade
FROM e

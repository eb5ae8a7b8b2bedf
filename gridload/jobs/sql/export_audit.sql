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
), email_pick AS (
    SELECT customer_id, contact_value, is_verified, updated_at,
        row_number() OVER (PARTITION BY customer_id ORDER BY effective_date DESC, contact_id DESC) AS rn
    FROM customer_contact
    WHERE contact_type = 'EMAIL' AND is_primary IS TRUE AND (end_date IS NULL OR end_date >= DATE '2024-12-31')
), phone_pick AS (
    SELECT customer_id, contact_value, updated_at,
        row_number() OVER (PARTITION BY customer_id ORDER BY effective_date DESC, contact_id DESC) AS rn
    FROM customer_contact
    WHERE contact_type = 'PHONE' AND is_primary IS TRUE AND (end_date IS NULL OR end_date >= DATE '2024-12-31')
), primary_contacts AS (
    SELECT COALESCE(e.customer_id, p.customer_id) AS customer_id, e.contact_value AS email_address,
        e.is_verified AS email_verified, e.updated_at AS email_updated_at, p.contact_value AS phone_number,
        p.updated_at AS phone_updated_at
    FROM (SELECT * FROM email_pick WHERE rn = 1) e
    FULL OUTER JOIN (SELECT * FROM phone_pick WHERE rn = 1) p ON e.customer_id = p.customer_id
), labels AS (
    SELECT domain, code, arg_max(code_label, code_value_id) AS code_label
    FROM code_value WHERE domain IN ('CUST_TYPE', 'ACCT_STATUS') GROUP BY domain, code
), customer_export AS (
    SELECT c.customer_id, c.first_name, c.last_name, c.middle_name, c.name_suffix,
        trim(upper(c.first_name) || ' ' || CASE WHEN c.middle_name IS NOT NULL THEN upper(c.middle_name) || ' ' ELSE '' END || upper(c.last_name), ' ') AS full_name_normalized,
        c.customer_type, lt.code_label AS cust_type_label, c.preferred_language,
        c.account_status AS customer_status, ls.code_label AS acct_status_label,
        COALESCE(c.account_status = 'INACTIVE', FALSE) AS is_inactive, c.status_reason,
        pc.email_address, pc.email_verified, pc.phone_number,
        greatest(COALESCE(c.updated_at, TIMESTAMPTZ '1970-01-01 00:00:00+00'), COALESCE(pc.email_updated_at, TIMESTAMPTZ '1970-01-01 00:00:00+00'),
                 COALESCE(pc.phone_updated_at, TIMESTAMPTZ '1970-01-01 00:00:00+00')) AS record_effective_ts,
        c.created_at, c.updated_at
    FROM customer_master c
    LEFT JOIN primary_contacts pc ON c.customer_id = pc.customer_id
    LEFT JOIN labels lt ON lt.domain = 'CUST_TYPE' AND lt.code = c.customer_type
    LEFT JOIN labels ls ON ls.domain = 'ACCT_STATUS' AND ls.code = c.account_status
), cur_billing AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY energy_account_id ORDER BY effective_date DESC, billing_account_id DESC) AS rn
        FROM billing_account WHERE end_date IS NULL OR end_date >= DATE '2024-12-31') WHERE rn = 1
), cur_premise AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY energy_account_id ORDER BY effective_date DESC, premise_id DESC) AS rn
        FROM premise WHERE end_date IS NULL OR end_date >= DATE '2024-12-31') WHERE rn = 1
), cur_meter AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY premise_id ORDER BY install_date DESC, meter_id DESC) AS rn
        FROM meter WHERE is_active IS TRUE AND (removal_date IS NULL OR removal_date >= DATE '2024-12-31')) WHERE rn = 1
), account_export AS (
    SELECT a.energy_account_id, a.account_number, a.account_status, a.service_type, a.rate_class, a.open_date,
        a.close_date, a.customer_id, c.first_name, c.last_name, c.middle_name, c.name_suffix,
        trim(upper(c.first_name) || ' ' || CASE WHEN c.middle_name IS NOT NULL THEN upper(c.middle_name) || ' ' ELSE '' END || upper(c.last_name), ' ') AS full_name_normalized, c.customer_type, c.preferred_language,
        c.account_status AS customer_status, pc.email_address, pc.email_verified, pc.phone_number,
        b.billing_account_id, b.billing_account_nbr, b.billing_cycle, b.payment_method, b.auto_pay_enrolled,
        b.paperless_enrolled, p.premise_id, p.address_line1, p.address_line2, p.city, p.state_code, p.zip_code,
        p.county, p.geo_latitude, p.geo_longitude, p.premise_type,
        trim(p.address_line1 || CASE WHEN p.address_line2 IS NOT NULL THEN ', ' || p.address_line2 ELSE '' END
             || ', ' || p.city || ', ' || p.state_code || ' ' || p.zip_code, ' ') AS full_address,
        m.meter_id, m.meter_number, m.meter_type, m.install_date,
        ls.code_label AS acct_status_label, lt.code_label AS cust_type_label,
        greatest(COALESCE(c.updated_at, TIMESTAMPTZ '1970-01-01 00:00:00+00'), COALESCE(a.updated_at, TIMESTAMPTZ '1970-01-01 00:00:00+00'),
                 COALESCE(b.updated_at, TIMESTAMPTZ '1970-01-01 00:00:00+00'), COALESCE(p.updated_at, TIMESTAMPTZ '1970-01-01 00:00:00+00'),
                 COALESCE(m.updated_at, TIMESTAMPTZ '1970-01-01 00:00:00+00'), COALESCE(pc.email_updated_at, TIMESTAMPTZ '1970-01-01 00:00:00+00'),
                 COALESCE(pc.phone_updated_at, TIMESTAMPTZ '1970-01-01 00:00:00+00')) AS record_effective_ts
    FROM energy_account a
    JOIN customer_master c ON a.customer_id = c.customer_id
    LEFT JOIN primary_contacts pc ON c.customer_id = pc.customer_id
    LEFT JOIN cur_billing b ON a.energy_account_id = b.energy_account_id
    LEFT JOIN cur_premise p ON a.energy_account_id = p.energy_account_id
    LEFT JOIN cur_meter m ON p.premise_id = m.premise_id
    LEFT JOIN labels ls ON ls.domain = 'ACCT_STATUS' AND ls.code = a.account_status
    LEFT JOIN labels lt ON lt.domain = 'CUST_TYPE' AND lt.code = c.customer_type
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
), grain AS (
    SELECT CASE WHEN (SELECT count(*) FROM monthly_usage) = (SELECT count(*) FROM usage_export)
        AND (SELECT count(DISTINCT usage_id) FROM monthly_usage) = (SELECT count(DISTINCT usage_id) FROM usage_export)
        AND abs((SELECT COALESCE(sum(kwh_usage), 0) FROM monthly_usage) - (SELECT COALESCE(sum(kwh_usage), 0) FROM usage_export)) <= 1
        THEN 0 ELSE 1 END AS n
), x AS (
    SELECT 'X1' AS check_id, abs((SELECT count(*) FROM customer_export) - (SELECT count(*) FROM customer_master)) AS offending
    UNION ALL SELECT 'X2', abs((SELECT count(*) FROM account_export) - (SELECT count(*) FROM energy_account a
        WHERE EXISTS (SELECT 1 FROM customer_master c WHERE c.customer_id = a.customer_id)))
    UNION ALL SELECT 'X3', COALESCE((SELECT sum(n) FROM (SELECT count(*) AS n FROM account_export GROUP BY energy_account_id HAVING count(*) > 1)), 0)
    UNION ALL SELECT 'X4', (SELECT n FROM grain)
    UNION ALL SELECT 'X5', (SELECT count(*) FROM account_export WHERE account_status = 'ACTIVE' AND premise_id IS NULL)
    UNION ALL SELECT 'X6', (SELECT count(*) FROM account_export WHERE full_name_normalized IS NULL)
    UNION ALL SELECT 'X7', (SELECT count(*) FROM account_export WHERE premise_id IS NOT NULL AND full_address IS NULL)
    UNION ALL SELECT 'B1', count(*) FILTER (WHERE abs(calc_total_billed - (calc_subtotal + calc_tax_amount)) > 0.01) FROM usage_export
    UNION ALL SELECT 'B2', count(*) FILTER (WHERE abs(calc_subtotal - (calc_fixed_charge + calc_energy_charge + calc_demand_charge)) > 0.01) FROM usage_export
    UNION ALL SELECT 'B3', count(*) FILTER (WHERE COALESCE(fixed_rate < 0, FALSE) OR COALESCE(energy_rate_per_kwh < 0, FALSE) OR COALESCE(demand_rate_per_kw < 0, FALSE) OR COALESCE(tax_rate < 0, FALSE) OR COALESCE(calc_fixed_charge < 0, FALSE) OR COALESCE(calc_energy_charge < 0, FALSE) OR COALESCE(calc_demand_charge < 0, FALSE) OR COALESCE(calc_subtotal < 0, FALSE) OR COALESCE(calc_tax_amount < 0, FALSE) OR COALESCE(calc_total_billed < 0, FALSE)) FROM usage_export
    UNION ALL SELECT 'B4', count(*) FILTER (WHERE calc_demand_charge <> 0 AND demand_rate_per_kw IS NULL) FROM usage_export
    UNION ALL SELECT 'B5', count(*) FILTER (WHERE abs(total_billed - calc_total_billed) > 0.05) FROM usage_export
)
SELECT check_id, CASE WHEN offending > 0 THEN 'FAIL' ELSE 'PASS' END AS status, offending FROM x

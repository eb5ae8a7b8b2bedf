WITH sa AS (
WITH f0 AS (
WITH x AS (SELECT 'O1' AS check_id, count(*) AS offending_rows FROM customer_contact c WHERE c.customer_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM customer_master p WHERE p.customer_id = c.customer_id) UNION ALL SELECT 'O2' AS check_id, count(*) AS offending_rows FROM energy_account c WHERE c.customer_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM customer_master p WHERE p.customer_id = c.customer_id) UNION ALL SELECT 'O3' AS check_id, count(*) AS offending_rows FROM billing_account c WHERE c.energy_account_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM energy_account p WHERE p.energy_account_id = c.energy_account_id) UNION ALL SELECT 'O4' AS check_id, count(*) AS offending_rows FROM premise c WHERE c.energy_account_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM energy_account p WHERE p.energy_account_id = c.energy_account_id) UNION ALL SELECT 'O5' AS check_id, count(*) AS offending_rows FROM meter c WHERE c.premise_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM premise p WHERE p.premise_id = c.premise_id) UNION ALL SELECT 'O6' AS check_id, count(*) AS offending_rows FROM monthly_usage c WHERE c.energy_account_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM energy_account p WHERE p.energy_account_id = c.energy_account_id) UNION ALL SELECT 'O7' AS check_id, count(*) AS offending_rows FROM monthly_usage c WHERE c.premise_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM premise p WHERE p.premise_id = c.premise_id) UNION ALL SELECT 'O8' AS check_id, count(*) AS offending_rows FROM monthly_usage c WHERE c.meter_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM meter p WHERE p.meter_id = c.meter_id) UNION ALL SELECT 'O9' AS check_id, count(*) AS offending_rows FROM monthly_usage c WHERE c.rate_plan IS NOT NULL AND NOT EXISTS (SELECT 1 FROM code_value p WHERE p.code = c.rate_plan AND p.domain = 'RATE_PLAN') UNION ALL SELECT 'O10' AS check_id, count(*) AS offending_rows FROM energy_account c WHERE c.account_status IS NOT NULL AND NOT EXISTS (SELECT 1 FROM code_value p WHERE p.code = c.account_status AND p.domain = 'ACCT_STATUS') UNION ALL SELECT 'O11' AS check_id, count(*) AS offending_rows FROM customer_master c WHERE c.customer_type IS NOT NULL AND NOT EXISTS (SELECT 1 FROM code_value p WHERE p.code = c.customer_type AND p.domain = 'CUST_TYPE'))
SELECT check_id, CASE WHEN offending_rows > 0 THEN 'FAIL' ELSE 'PASS' END AS status, offending_rows FROM x
),
f1 AS (
WITH x AS (SELECT 'U1' AS check_id, count(*) AS offending_groups, COALESCE(sum(n), 0) AS offending_rows FROM (SELECT count(*) AS n FROM customer_master WHERE customer_id IS NOT NULL GROUP BY customer_id HAVING count(*) > 1) UNION ALL SELECT 'U2' AS check_id, count(*) AS offending_groups, COALESCE(sum(n), 0) AS offending_rows FROM (SELECT count(*) AS n FROM customer_contact WHERE contact_id IS NOT NULL GROUP BY contact_id HAVING count(*) > 1) UNION ALL SELECT 'U3' AS check_id, count(*) AS offending_groups, COALESCE(sum(n), 0) AS offending_rows FROM (SELECT count(*) AS n FROM energy_account WHERE energy_account_id IS NOT NULL GROUP BY energy_account_id HAVING count(*) > 1) UNION ALL SELECT 'U4' AS check_id, count(*) AS offending_groups, COALESCE(sum(n), 0) AS offending_rows FROM (SELECT count(*) AS n FROM energy_account WHERE account_number IS NOT NULL GROUP BY account_number HAVING count(*) > 1) UNION ALL SELECT 'U5' AS check_id, count(*) AS offending_groups, COALESCE(sum(n), 0) AS offending_rows FROM (SELECT count(*) AS n FROM billing_account WHERE billing_account_id IS NOT NULL GROUP BY billing_account_id HAVING count(*) > 1) UNION ALL SELECT 'U6' AS check_id, count(*) AS offending_groups, COALESCE(sum(n), 0) AS offending_rows FROM (SELECT count(*) AS n FROM premise WHERE premise_id IS NOT NULL GROUP BY premise_id HAVING count(*) > 1) UNION ALL SELECT 'U7' AS check_id, count(*) AS offending_groups, COALESCE(sum(n), 0) AS offending_rows FROM (SELECT count(*) AS n FROM meter WHERE meter_id IS NOT NULL GROUP BY meter_id HAVING count(*) > 1) UNION ALL SELECT 'U8' AS check_id, count(*) AS offending_groups, COALESCE(sum(n), 0) AS offending_rows FROM (SELECT count(*) AS n FROM meter WHERE meter_number IS NOT NULL GROUP BY meter_number HAVING count(*) > 1) UNION ALL SELECT 'U9' AS check_id, count(*) AS offending_groups, COALESCE(sum(n), 0) AS offending_rows FROM (SELECT count(*) AS n FROM monthly_usage WHERE usage_id IS NOT NULL GROUP BY usage_id HAVING count(*) > 1) UNION ALL SELECT 'U10' AS check_id, count(*) AS offending_groups, COALESCE(sum(n), 0) AS offending_rows FROM (SELECT count(*) AS n FROM monthly_usage WHERE energy_account_id IS NOT NULL AND billing_month IS NOT NULL GROUP BY energy_account_id, billing_month HAVING count(*) > 1) UNION ALL SELECT 'U11' AS check_id, count(*) AS offending_groups, COALESCE(sum(n), 0) AS offending_rows FROM (SELECT count(*) AS n FROM code_value WHERE domain IS NOT NULL AND code IS NOT NULL GROUP BY domain, code HAVING count(*) > 1))
SELECT check_id, offending_groups, offending_rows, CASE WHEN offending_groups > 0 THEN 'FAIL' ELSE 'PASS' END AS status FROM x
),
f2 AS (
WITH x AS (SELECT 'C_customer_master' AS check_id, count(*) FILTER (WHERE ((first_name) IS NULL OR regexp_full_match(first_name, '[ \t\n\r\f\v]*')) OR ((last_name) IS NULL OR regexp_full_match(last_name, '[ \t\n\r\f\v]*')) OR ((customer_type) IS NULL OR regexp_full_match(customer_type, '[ \t\n\r\f\v]*')) OR ((account_status) IS NULL OR regexp_full_match(account_status, '[ \t\n\r\f\v]*'))) AS offending_rows FROM customer_master UNION ALL SELECT 'C_customer_contact' AS check_id, count(*) FILTER (WHERE ((customer_id) IS NULL OR regexp_full_match(customer_id, '[ \t\n\r\f\v]*')) OR ((contact_type) IS NULL OR regexp_full_match(contact_type, '[ \t\n\r\f\v]*')) OR ((contact_value) IS NULL OR regexp_full_match(contact_value, '[ \t\n\r\f\v]*')) OR effective_date IS NULL) AS offending_rows FROM customer_contact UNION ALL SELECT 'C_energy_account' AS check_id, count(*) FILTER (WHERE ((customer_id) IS NULL OR regexp_full_match(customer_id, '[ \t\n\r\f\v]*')) OR ((account_number) IS NULL OR regexp_full_match(account_number, '[ \t\n\r\f\v]*')) OR ((account_status) IS NULL OR regexp_full_match(account_status, '[ \t\n\r\f\v]*')) OR ((rate_class) IS NULL OR regexp_full_match(rate_class, '[ \t\n\r\f\v]*')) OR open_date IS NULL) AS offending_rows FROM energy_account UNION ALL SELECT 'C_billing_account' AS check_id, count(*) FILTER (WHERE ((energy_account_id) IS NULL OR regexp_full_match(energy_account_id, '[ \t\n\r\f\v]*')) OR ((billing_account_nbr) IS NULL OR regexp_full_match(billing_account_nbr, '[ \t\n\r\f\v]*')) OR ((billing_cycle) IS NULL OR regexp_full_match(billing_cycle, '[ \t\n\r\f\v]*')) OR effective_date IS NULL) AS offending_rows FROM billing_account UNION ALL SELECT 'C_premise' AS check_id, count(*) FILTER (WHERE ((energy_account_id) IS NULL OR regexp_full_match(energy_account_id, '[ \t\n\r\f\v]*')) OR ((address_line1) IS NULL OR regexp_full_match(address_line1, '[ \t\n\r\f\v]*')) OR ((city) IS NULL OR regexp_full_match(city, '[ \t\n\r\f\v]*')) OR ((state_code) IS NULL OR regexp_full_match(state_code, '[ \t\n\r\f\v]*')) OR ((zip_code) IS NULL OR regexp_full_match(zip_code, '[ \t\n\r\f\v]*')) OR effective_date IS NULL) AS offending_rows FROM premise UNION ALL SELECT 'C_meter' AS check_id, count(*) FILTER (WHERE ((premise_id) IS NULL OR regexp_full_match(premise_id, '[ \t\n\r\f\v]*')) OR ((meter_number) IS NULL OR regexp_full_match(meter_number, '[ \t\n\r\f\v]*')) OR install_date IS NULL) AS offending_rows FROM meter UNION ALL SELECT 'C_monthly_usage' AS check_id, count(*) FILTER (WHERE ((energy_account_id) IS NULL OR regexp_full_match(energy_account_id, '[ \t\n\r\f\v]*')) OR ((premise_id) IS NULL OR regexp_full_match(premise_id, '[ \t\n\r\f\v]*')) OR ((meter_id) IS NULL OR regexp_full_match(meter_id, '[ \t\n\r\f\v]*')) OR ((billing_month) IS NULL OR regexp_full_match(billing_month, '[ \t\n\r\f\v]*')) OR bill_start_date IS NULL OR bill_end_date IS NULL OR billing_days IS NULL OR kwh_usage IS NULL OR ((rate_plan) IS NULL OR regexp_full_match(rate_plan, '[ \t\n\r\f\v]*'))) AS offending_rows FROM monthly_usage UNION ALL SELECT 'C_ACTIVE_PREMISE', count(*) FROM energy_account a WHERE a.account_status = 'ACTIVE' AND NOT EXISTS (SELECT 1 FROM premise p WHERE p.energy_account_id = a.energy_account_id AND (p.end_date IS NULL OR p.end_date >= DATE '2024-12-31')) UNION ALL SELECT 'C_ACTIVE_BILLING', count(*) FROM energy_account a WHERE a.account_status = 'ACTIVE' AND NOT EXISTS (SELECT 1 FROM billing_account p WHERE p.energy_account_id = a.energy_account_id AND (p.end_date IS NULL OR p.end_date >= DATE '2024-12-31')) UNION ALL SELECT 'C_CLOSED_DATE', count(*) FROM energy_account WHERE account_status = 'CLOSED' AND close_date IS NULL)
SELECT check_id, offending_rows, CASE WHEN offending_rows > 0 THEN 'FAIL' ELSE 'PASS' END AS status FROM x
),
f3 AS (
WITH x AS (SELECT 'D1' AS check_id, count(*) FILTER (WHERE customer_type NOT IN ('RESIDENTIAL', 'COMMERCIAL', 'INDUSTRIAL')) AS offending_rows FROM customer_master UNION ALL SELECT 'D2' AS check_id, count(*) FILTER (WHERE account_status NOT IN ('ACTIVE', 'INACTIVE', 'PENDING', 'CLOSED', 'SUSPENDED')) AS offending_rows FROM customer_master UNION ALL SELECT 'D3' AS check_id, count(*) FILTER (WHERE account_status NOT IN ('ACTIVE', 'INACTIVE', 'PENDING', 'CLOSED', 'SUSPENDED')) AS offending_rows FROM energy_account UNION ALL SELECT 'D4' AS check_id, count(*) FILTER (WHERE contact_type NOT IN ('EMAIL', 'PHONE', 'MAILING_ADDRESS')) AS offending_rows FROM customer_contact UNION ALL SELECT 'D5' AS check_id, count(*) FILTER (WHERE meter_type NOT IN ('ANALOG', 'SMART', 'AMI')) AS offending_rows FROM meter UNION ALL SELECT 'D6' AS check_id, count(*) FILTER (WHERE read_type NOT IN ('ACTUAL', 'ESTIMATED')) AS offending_rows FROM monthly_usage UNION ALL SELECT 'D7' AS check_id, count(*) FILTER (WHERE NOT regexp_full_match(billing_month, '[0-9]{4}-(0[1-9]|1[0-2])')) AS offending_rows FROM monthly_usage UNION ALL SELECT 'D8' AS check_id, count(*) FILTER (WHERE NOT regexp_full_match(state_code, '[A-Z]{2}')) AS offending_rows FROM premise UNION ALL SELECT 'D9' AS check_id, count(*) FILTER (WHERE NOT regexp_full_match(zip_code, '[0-9]{5}(-[0-9]{4})?')) AS offending_rows FROM premise UNION ALL SELECT 'D10' AS check_id, count(*) FILTER (WHERE NOT regexp_full_match(billing_cycle, '0[1-9]|1[0-9]|20')) AS offending_rows FROM billing_account UNION ALL SELECT 'D11' AS check_id, count(*) FILTER (WHERE length(preferred_language) > 10) AS offending_rows FROM customer_master)
SELECT check_id, offending_rows, CASE WHEN offending_rows > 0 THEN 'FAIL' ELSE 'PASS' END AS status FROM x
),
f4 AS (
WITH x AS (SELECT 'R1' AS check_id, count(*) FILTER (WHERE kwh_usage < 0) AS offending_rows FROM monthly_usage UNION ALL SELECT 'R2' AS check_id, count(*) FILTER (WHERE peak_demand_kw < 0) AS offending_rows FROM monthly_usage UNION ALL SELECT 'R3' AS check_id, count(*) FILTER (WHERE curr_meter_reading < prev_meter_reading) AS offending_rows FROM monthly_usage UNION ALL SELECT 'R4' AS check_id, count(*) FILTER (WHERE bill_end_date < bill_start_date) AS offending_rows FROM monthly_usage UNION ALL SELECT 'R5' AS check_id, count(*) FILTER (WHERE billing_days < 1 OR billing_days > 45) AS offending_rows FROM monthly_usage UNION ALL SELECT 'R6' AS check_id, count(*) FILTER (WHERE updated_at < created_at) AS offending_rows FROM monthly_usage UNION ALL SELECT 'R7' AS check_id, count(*) FILTER (WHERE updated_at < created_at) AS offending_rows FROM customer_master UNION ALL SELECT 'R8' AS check_id, count(*) FILTER (WHERE updated_at < created_at) AS offending_rows FROM energy_account UNION ALL SELECT 'R9' AS check_id, count(*) FILTER (WHERE close_date < open_date) AS offending_rows FROM energy_account)
SELECT check_id, offending_rows, CASE WHEN offending_rows > 0 THEN 'FAIL' ELSE 'PASS' END AS status FROM x
),
f5 AS (
WITH x AS (
    SELECT 'K1' AS check_id, count(*) AS offending_parents FROM (SELECT DISTINCT customer_id FROM customer_master) c
    WHERE (SELECT count(*) FROM customer_contact k WHERE k.customer_id = c.customer_id AND k.contact_type = 'EMAIL'
           AND k.is_primary IS TRUE AND (k.end_date IS NULL OR k.end_date >= DATE '2024-12-31')) > 1
    UNION ALL
    SELECT 'K2', count(*) FROM (SELECT DISTINCT premise_id FROM premise) p
    WHERE (SELECT count(*) FROM meter m WHERE m.premise_id = p.premise_id AND m.is_active IS TRUE
           AND (m.removal_date IS NULL OR m.removal_date >= DATE '2024-12-31')) > 1
    UNION ALL
    SELECT 'K3', count(*) FROM (SELECT DISTINCT customer_id FROM customer_master WHERE customer_id IS NOT NULL) c
    WHERE NOT EXISTS (SELECT 1 FROM energy_account a WHERE a.customer_id = c.customer_id)
    UNION ALL
    SELECT 'K4', count(*) FROM (SELECT DISTINCT energy_account_id FROM energy_account
                                WHERE account_status = 'ACTIVE' AND energy_account_id IS NOT NULL) a
    WHERE NOT EXISTS (SELECT 1 FROM monthly_usage u WHERE u.energy_account_id = a.energy_account_id))
SELECT check_id, offending_parents, CASE WHEN offending_parents > 0 THEN 'FAIL' ELSE 'PASS' END AS status FROM x
), audit AS (
SELECT check_id, 'ORPHAN' AS family, status, offending_rows AS offending FROM f0
UNION ALL
SELECT check_id, 'UNIQUE' AS family, status, offending_groups AS offending FROM f1
UNION ALL
SELECT check_id, 'COMPLETENESS' AS family, status, offending_rows AS offending FROM f2
UNION ALL
SELECT check_id, 'DOMAIN' AS family, status, offending_rows AS offending FROM f3
UNION ALL
SELECT check_id, 'RANGE' AS family, status, offending_rows AS offending FROM f4
UNION ALL
SELECT check_id, 'CARDINALITY' AS family, status, offending_parents AS offending FROM f5)
SELECT * FROM audit
),
xa AS (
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
),
rp AS (
WITH c AS (
    SELECT *, CASE WHEN json_valid(attributes) THEN attributes END AS j FROM code_value WHERE domain = 'RATE_PLAN'
), x AS (
    SELECT code_value_id, code, is_active,
        COALESCE(json_type(j) = 'OBJECT', FALSE) AS has_attributes,
        COALESCE(CASE WHEN json_type(j, '$.fixed') IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'VARCHAR') THEN TRY_CAST(json_extract_string(j, '$.fixed') AS DECIMAL(10,2)) END IS NOT NULL, FALSE) AS fixed_ok, COALESCE(CASE WHEN json_type(j, '$.energy') IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'VARCHAR') THEN TRY_CAST(json_extract_string(j, '$.energy') AS DECIMAL(10,6)) END IS NOT NULL, FALSE) AS energy_ok, COALESCE(CASE WHEN json_type(j, '$.tax') IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'VARCHAR') THEN TRY_CAST(json_extract_string(j, '$.tax') AS DECIMAL(10,6)) END IS NOT NULL, FALSE) AS tax_ok,
        COALESCE(NOT (regexp_replace(code_label, '^[ \t\n\r\f\v]+', '') LIKE '{%'
                     OR regexp_replace(code_label, '^[ \t\n\r\f\v]+', '') LIKE '[%'), TRUE) AS label_ok
    FROM c)
SELECT *, CASE WHEN has_attributes AND fixed_ok AND energy_ok AND tax_ok AND label_ok THEN 'PASS' ELSE 'FAIL' END AS status FROM x
),
es AS (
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
), m AS (
    SELECT billing_month, count(*) AS rows, count(*) FILTER (WHERE usage_quality_status = 'ESTIMATED') AS estimated
    FROM usage_export GROUP BY billing_month
), s AS (SELECT *, CAST(ROUND(CAST(estimated AS DECIMAL(20,0)) * 100 / rows, 2) AS DECIMAL(7,2)) AS share_pct FROM m)
SELECT billing_month, rows, estimated, share_pct, CASE WHEN share_pct BETWEEN 5 AND 20 THEN 'PASS' ELSE 'WARN' END AS status,
    CAST(CASE WHEN share_pct < 5 THEN 5 - share_pct WHEN share_pct > 20 THEN share_pct - 20 ELSE 0 END AS DECIMAL(7,2)) AS shortfall_pct
FROM s
),
uv AS (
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
SELECT usage_id, energy_account_id, billing_month, updated_at, error_code, accepted FROM validated
), checks AS (
    SELECT check_id, status, offending FROM sa
    UNION ALL SELECT check_id, status, offending FROM xa
    UNION ALL SELECT 'P1', CASE WHEN n > 0 THEN 'FAIL' ELSE 'PASS' END, n
        FROM (SELECT count(*) AS n FROM rp WHERE is_active IS TRUE AND status = 'FAIL')
    UNION ALL SELECT 'V1', CASE WHEN n > 0 THEN 'WARN' ELSE 'PASS' END, n
        FROM (SELECT count(*) AS n FROM es WHERE status = 'WARN')
    UNION ALL SELECT 'E1', CASE WHEN n > 0 THEN 'EXPECTED_INVALID' ELSE 'PASS' END, n
        FROM (SELECT count(*) AS n FROM uv WHERE NOT accepted)
), ranked AS (
    SELECT CAST(row_number() OVER (ORDER BY CASE status WHEN 'FAIL' THEN 1 WHEN 'WARN' THEN 2
        WHEN 'EXPECTED_INVALID' THEN 3 WHEN 'PASS' THEN 4 END, check_id) AS INTEGER) AS ordinal, check_id, status, offending
    FROM checks
), total AS (SELECT count(*) AS n FROM checks)
SELECT * FROM ranked
UNION ALL SELECT CAST((SELECT n FROM total) + 1 AS INTEGER), 'TALLY_FAIL', 'FAIL', (SELECT count(*) FROM checks WHERE status = 'FAIL')
UNION ALL SELECT CAST((SELECT n FROM total) + 2 AS INTEGER), 'TALLY_WARN', 'WARN', (SELECT count(*) FROM checks WHERE status = 'WARN')
UNION ALL SELECT CAST((SELECT n FROM total) + 3 AS INTEGER), 'TALLY_EXPECTED_INVALID', 'EXPECTED_INVALID',
    (SELECT count(*) FROM checks WHERE status = 'EXPECTED_INVALID')
UNION ALL SELECT CAST((SELECT n FROM total) + 4 AS INTEGER), 'TALLY_PASS', 'PASS', (SELECT count(*) FROM checks WHERE status = 'PASS')
UNION ALL SELECT CAST((SELECT n FROM total) + 5 AS INTEGER), 'OVERALL',
    CASE WHEN (SELECT count(*) FROM checks WHERE status = 'FAIL') > 0 THEN 'FAIL'
         WHEN (SELECT count(*) FROM checks WHERE status = 'WARN') > 0 THEN 'WARN' ELSE 'PASS' END,
    (SELECT n FROM total)

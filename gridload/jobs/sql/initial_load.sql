WITH email_pick AS (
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
), cv AS (
    SELECT customer_id, updated_at, created_at, record_effective_ts, CASE WHEN ((customer_id) IS NULL OR regexp_full_match(customer_id, '[ \t\n\r\f\v]*')) THEN 'CUST_MISSING_ID' WHEN ((first_name) IS NULL OR regexp_full_match(first_name, '[ \t\n\r\f\v]*')) THEN 'CUST_MISSING_FIRSTNAME' WHEN ((last_name) IS NULL OR regexp_full_match(last_name, '[ \t\n\r\f\v]*')) THEN 'CUST_MISSING_LASTNAME' WHEN ((full_name_normalized) IS NULL OR regexp_full_match(full_name_normalized, '[ \t\n\r\f\v]*')) THEN 'CUST_MISSING_FULLNAME' WHEN ((customer_status) IS NULL OR regexp_full_match(customer_status, '[ \t\n\r\f\v]*')) THEN 'CUST_MISSING_STATUS' WHEN customer_status NOT IN ('ACTIVE', 'INACTIVE', 'PENDING', 'CLOSED') THEN 'CUST_INVALID_STATUS' WHEN ((customer_type) IS NULL OR regexp_full_match(customer_type, '[ \t\n\r\f\v]*')) THEN 'CUST_MISSING_TYPE' WHEN customer_type NOT IN ('RESIDENTIAL', 'COMMERCIAL', 'INDUSTRIAL') THEN 'CUST_INVALID_TYPE' END AS error_code FROM customer_export
), ok_customers AS (SELECT customer_id AS id FROM cv WHERE error_code IS NULL
), av0 AS (
    SELECT *, CASE WHEN account_status = 'CLOSED' THEN 'INACTIVE' ELSE account_status END AS st FROM account_export
), av AS (
    SELECT energy_account_id, customer_id, record_effective_ts, CASE WHEN (CASE WHEN ((energy_account_id) IS NULL OR regexp_full_match(energy_account_id, '[ \t\n\r\f\v]*')) THEN 'ACCT_MISSING_ID' WHEN ((customer_id) IS NULL OR regexp_full_match(customer_id, '[ \t\n\r\f\v]*')) THEN 'ACCT_MISSING_CUST_ID' WHEN ((account_number) IS NULL OR regexp_full_match(account_number, '[ \t\n\r\f\v]*')) THEN 'ACCT_MISSING_ACCT_NBR' WHEN ((st) IS NULL OR regexp_full_match(st, '[ \t\n\r\f\v]*')) THEN 'ACCT_MISSING_STATUS' WHEN st NOT IN ('ACTIVE', 'INACTIVE', 'SUSPENDED', 'PENDING') THEN 'ACCT_INVALID_STATUS' WHEN ((rate_class) IS NULL OR regexp_full_match(rate_class, '[ \t\n\r\f\v]*')) THEN 'ACCT_MISSING_RATE_CLASS' WHEN open_date IS NULL THEN 'ACCT_MISSING_OPEN_DATE' END) IS NOT NULL THEN (CASE WHEN ((energy_account_id) IS NULL OR regexp_full_match(energy_account_id, '[ \t\n\r\f\v]*')) THEN 'ACCT_MISSING_ID' WHEN ((customer_id) IS NULL OR regexp_full_match(customer_id, '[ \t\n\r\f\v]*')) THEN 'ACCT_MISSING_CUST_ID' WHEN ((account_number) IS NULL OR regexp_full_match(account_number, '[ \t\n\r\f\v]*')) THEN 'ACCT_MISSING_ACCT_NBR' WHEN ((st) IS NULL OR regexp_full_match(st, '[ \t\n\r\f\v]*')) THEN 'ACCT_MISSING_STATUS' WHEN st NOT IN ('ACTIVE', 'INACTIVE', 'SUSPENDED', 'PENDING') THEN 'ACCT_INVALID_STATUS' WHEN ((rate_class) IS NULL OR regexp_full_match(rate_class, '[ \t\n\r\f\v]*')) THEN 'ACCT_MISSING_RATE_CLASS' WHEN open_date IS NULL THEN 'ACCT_MISSING_OPEN_DATE' END)
        WHEN customer_id IS NULL OR customer_id NOT IN (SELECT id FROM ok_customers) THEN 'VAL-FK-001' END AS error_code FROM av0
), ok_accounts AS (SELECT energy_account_id AS id FROM av WHERE error_code IS NULL
), rate_codes AS (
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
), u0 AS (SELECT * FROM validated
), u1 AS (
    SELECT *, CASE WHEN error_code IS NULL AND (energy_account_id IS NULL OR energy_account_id NOT IN (SELECT id FROM ok_accounts))
                   THEN 'VAL-FK-001' ELSE error_code END AS code1 FROM u0
), r AS (SELECT *, CASE WHEN premise_id IS NULL OR bill_start_date IS NULL OR bill_end_date IS NULL OR kwh_effective IS NULL OR rate_plan IS NULL THEN 'NOT_NULL'
        WHEN length(usage_id) > 30 OR length(energy_account_id) > 20 OR length(premise_id) > 20 OR length(meter_id) > 20
             OR length(billing_month) > 7 OR length(COALESCE(read_type, 'ACTUAL')) > 10 OR length(rate_plan) > 30 OR length(correction_reason) > 200 THEN 'LENGTH'
        WHEN billing_days < -999 OR billing_days > 999 OR abs(COALESCE(calc_fixed_charge, 0)) >= 100000000
             OR abs(COALESCE(calc_energy_charge, 0)) >= 100000000 OR abs(COALESCE(calc_demand_charge, 0)) >= 100000000
             OR abs(COALESCE(calc_subtotal, 0)) >= 100000000 OR abs(COALESCE(calc_tax_amount, 0)) >= 100000000
             OR abs(COALESCE(calc_total_billed, 0)) >= 100000000 THEN 'PRECISION'
        WHEN kwh_usage < 0 OR COALESCE(calc_total_billed, 0) < 0 OR peak_demand_kw < 0 THEN 'CHECK' END AS cons FROM u1 WHERE code1 IS NULL
), firsts AS (SELECT energy_account_id, billing_month, usage_id, min(updated_at) AS f FROM r WHERE cons IS NULL GROUP BY ALL
), keep AS (SELECT energy_account_id, billing_month, arg_min(usage_id, (f IS NULL, f, usage_id)) AS keep_id, count(*) AS n
    FROM firsts GROUP BY ALL
), ufinal AS (
    SELECT u1.*, CASE WHEN u1.code1 IS NOT NULL THEN u1.code1
        WHEN r.cons IS NOT NULL THEN 'TGT_' || r.cons
        WHEN k.n > 1 AND u1.usage_id <> k.keep_id THEN 'TGT_UNIQUE' END AS final_code
    FROM u1 LEFT JOIN (SELECT DISTINCT usage_id, energy_account_id, billing_month, updated_at, created_at, cons FROM r) r
        ON r.usage_id IS NOT DISTINCT FROM u1.usage_id AND r.updated_at IS NOT DISTINCT FROM u1.updated_at
       AND r.created_at IS NOT DISTINCT FROM u1.created_at AND r.billing_month IS NOT DISTINCT FROM u1.billing_month
       AND u1.code1 IS NULL
    LEFT JOIN keep k ON u1.energy_account_id = k.energy_account_id AND u1.billing_month = k.billing_month
), counts AS (
    SELECT 'CUSTOMER' AS entity, count(*) AS records_read, count(*) FILTER (WHERE error_code IS NOT NULL) AS records_rejected,
        count(DISTINCT customer_id) FILTER (WHERE error_code IS NULL) AS target_rows FROM cv
    UNION ALL
    SELECT 'ENERGY_ACCOUNT', count(*), count(*) FILTER (WHERE error_code IS NOT NULL),
        count(DISTINCT energy_account_id) FILTER (WHERE error_code IS NULL) FROM av
    UNION ALL
    SELECT 'MONTHLY_USAGE', count(*), count(*) FILTER (WHERE final_code IS NOT NULL),
        count(DISTINCT usage_id) FILTER (WHERE final_code IS NULL) FROM ufinal
)
SELECT entity, records_read, records_rejected, records_read - records_rejected AS records_accepted, target_rows,
    records_read - records_rejected - target_rows AS variance,
    CASE WHEN records_read - records_rejected = target_rows THEN 'PASS' ELSE 'FAIL' END AS recon_status FROM counts

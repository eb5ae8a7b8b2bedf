WITH judged_customers AS (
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
), v AS (SELECT customer_id, CASE WHEN ((customer_id) IS NULL OR regexp_full_match(customer_id, '[ \t\n\r\f\v]*')) THEN 'CUST_MISSING_ID' WHEN ((first_name) IS NULL OR regexp_full_match(first_name, '[ \t\n\r\f\v]*')) THEN 'CUST_MISSING_FIRSTNAME' WHEN ((last_name) IS NULL OR regexp_full_match(last_name, '[ \t\n\r\f\v]*')) THEN 'CUST_MISSING_LASTNAME' WHEN ((full_name_normalized) IS NULL OR regexp_full_match(full_name_normalized, '[ \t\n\r\f\v]*')) THEN 'CUST_MISSING_FULLNAME' WHEN ((customer_status) IS NULL OR regexp_full_match(customer_status, '[ \t\n\r\f\v]*')) THEN 'CUST_MISSING_STATUS' WHEN customer_status NOT IN ('ACTIVE', 'INACTIVE', 'PENDING', 'CLOSED') THEN 'CUST_INVALID_STATUS' WHEN ((customer_type) IS NULL OR regexp_full_match(customer_type, '[ \t\n\r\f\v]*')) THEN 'CUST_MISSING_TYPE' WHEN customer_type NOT IN ('RESIDENTIAL', 'COMMERCIAL', 'INDUSTRIAL') THEN 'CUST_INVALID_TYPE' END AS error_code FROM customer_export)
SELECT customer_id, error_code, error_code IS NULL AS accepted FROM v
), judged_accounts AS (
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
), mapped AS (
    SELECT *, CASE WHEN account_status = 'CLOSED' THEN 'INACTIVE' ELSE account_status END AS st FROM account_export
), v AS (SELECT energy_account_id, st, CASE WHEN ((energy_account_id) IS NULL OR regexp_full_match(energy_account_id, '[ \t\n\r\f\v]*')) THEN 'ACCT_MISSING_ID' WHEN ((customer_id) IS NULL OR regexp_full_match(customer_id, '[ \t\n\r\f\v]*')) THEN 'ACCT_MISSING_CUST_ID' WHEN ((account_number) IS NULL OR regexp_full_match(account_number, '[ \t\n\r\f\v]*')) THEN 'ACCT_MISSING_ACCT_NBR' WHEN ((st) IS NULL OR regexp_full_match(st, '[ \t\n\r\f\v]*')) THEN 'ACCT_MISSING_STATUS' WHEN st NOT IN ('ACTIVE', 'INACTIVE', 'SUSPENDED', 'PENDING') THEN 'ACCT_INVALID_STATUS' WHEN ((rate_class) IS NULL OR regexp_full_match(rate_class, '[ \t\n\r\f\v]*')) THEN 'ACCT_MISSING_RATE_CLASS' WHEN open_date IS NULL THEN 'ACCT_MISSING_OPEN_DATE' END AS error_code FROM mapped)
SELECT energy_account_id, st AS account_status, CASE WHEN st = 'ACTIVE' THEN 1 ELSE 0 END AS is_active, error_code,
    error_code IS NULL AS accepted FROM v
), exported AS (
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
)
SELECT * FROM account_export
), accounts AS (
    SELECT e.energy_account_id, e.billing_account_id, e.premise_id, e.meter_id,
        COALESCE(j.error_code, CASE WHEN e.customer_id NOT IN (SELECT customer_id FROM judged_customers WHERE accepted) THEN 'VAL-FK-001' END) AS code
    FROM exported e JOIN judged_accounts j USING (energy_account_id)
), changes AS (
    SELECT 'CUSTOMER' AS entity, customer_id AS record_id, created_at, FALSE AS skipped, error_code AS code
    FROM customer_master c JOIN judged_customers USING (customer_id) WHERE c.updated_at > TIMESTAMPTZ '2024-07-01 00:00:00+00'
    UNION ALL
    SELECT 'CUSTOMER_CONTACT', contact_id, created_at, FALSE,
        CASE WHEN NOT EXISTS (SELECT 1 FROM judged_customers j WHERE j.accepted AND j.customer_id = c.customer_id) THEN 'VAL-FK-001' END
    FROM customer_contact c WHERE updated_at > TIMESTAMPTZ '2024-07-01 00:00:00+00'
    UNION ALL
    SELECT 'ENERGY_ACCOUNT', t.energy_account_id, created_at, a.energy_account_id IS NULL, code
    FROM energy_account t LEFT JOIN accounts a USING (energy_account_id) WHERE updated_at > TIMESTAMPTZ '2024-07-01 00:00:00+00'
    UNION ALL
    SELECT 'BILLING_ACCOUNT', t.billing_account_id, created_at, a.energy_account_id IS NULL, CASE WHEN code IS NOT NULL THEN 'VAL-FK-001' END
    FROM billing_account t LEFT JOIN accounts a ON a.billing_account_id = t.billing_account_id WHERE updated_at > TIMESTAMPTZ '2024-07-01 00:00:00+00'
    UNION ALL
    SELECT 'PREMISE', t.premise_id, created_at, a.energy_account_id IS NULL, CASE WHEN code IS NOT NULL THEN 'VAL-FK-001' END
    FROM premise t LEFT JOIN accounts a ON a.premise_id = t.premise_id WHERE updated_at > TIMESTAMPTZ '2024-07-01 00:00:00+00'
    UNION ALL
    SELECT 'METER', t.meter_id, created_at, a.energy_account_id IS NULL, CASE WHEN code IS NOT NULL THEN 'VAL-FK-001' END
    FROM meter t LEFT JOIN accounts a ON a.meter_id = t.meter_id WHERE updated_at > TIMESTAMPTZ '2024-07-01 00:00:00+00'
)
SELECT entity, record_id, CASE WHEN skipped THEN 'SKIPPED' WHEN code IS NOT NULL THEN 'REJECTED'
    WHEN created_at > TIMESTAMPTZ '2024-07-01 00:00:00+00' THEN 'INSERTED' ELSE 'UPDATED' END AS outcome, code AS error_code
FROM changes

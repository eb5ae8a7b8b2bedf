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

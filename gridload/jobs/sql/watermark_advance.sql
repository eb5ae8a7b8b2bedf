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
), marks AS (
    SELECT t.table_name, COALESCE(max(w.last_extracted_ts), TIMESTAMPTZ '1970-01-01 00:00:00+00') AS ts,
        COALESCE(arg_max(w.last_max_source_id, w.watermark_id), '') AS id
    FROM (VALUES ('CUSTOMER.CUSTOMER'), ('CUSTOMER.ENERGY_ACCOUNT')) t(table_name)
    LEFT JOIN etl_watermark w ON w.table_name = t.table_name AND w.is_active = 1 AND w.job_type = 'DAILY'
    GROUP BY t.table_name), cv AS (
    SELECT customer_id, record_effective_ts, CASE WHEN ((customer_id) IS NULL OR regexp_full_match(customer_id, '[ \t\n\r\f\v]*')) THEN 'CUST_MISSING_ID' WHEN ((first_name) IS NULL OR regexp_full_match(first_name, '[ \t\n\r\f\v]*')) THEN 'CUST_MISSING_FIRSTNAME' WHEN ((last_name) IS NULL OR regexp_full_match(last_name, '[ \t\n\r\f\v]*')) THEN 'CUST_MISSING_LASTNAME' WHEN ((full_name_normalized) IS NULL OR regexp_full_match(full_name_normalized, '[ \t\n\r\f\v]*')) THEN 'CUST_MISSING_FULLNAME' WHEN ((customer_status) IS NULL OR regexp_full_match(customer_status, '[ \t\n\r\f\v]*')) THEN 'CUST_MISSING_STATUS' WHEN customer_status NOT IN ('ACTIVE', 'INACTIVE', 'PENDING', 'CLOSED') THEN 'CUST_INVALID_STATUS' WHEN ((customer_type) IS NULL OR regexp_full_match(customer_type, '[ \t\n\r\f\v]*')) THEN 'CUST_MISSING_TYPE' WHEN customer_type NOT IN ('RESIDENTIAL', 'COMMERCIAL', 'INDUSTRIAL') THEN 'CUST_INVALID_TYPE' END AS error_code FROM customer_export
), ok_customers AS (SELECT customer_id AS id FROM cv WHERE error_code IS NULL
), cread AS (
    SELECT cv.* FROM cv, marks m WHERE m.table_name = 'CUSTOMER.CUSTOMER'
      AND (cv.record_effective_ts > m.ts OR (cv.record_effective_ts = m.ts AND cv.customer_id > m.id))
), av0 AS (
    SELECT *, CASE WHEN account_status = 'CLOSED' THEN 'INACTIVE' ELSE account_status END AS st FROM account_export
), aread AS (
    SELECT av0.energy_account_id, av0.record_effective_ts, CASE WHEN (CASE WHEN ((energy_account_id) IS NULL OR regexp_full_match(energy_account_id, '[ \t\n\r\f\v]*')) THEN 'ACCT_MISSING_ID' WHEN ((customer_id) IS NULL OR regexp_full_match(customer_id, '[ \t\n\r\f\v]*')) THEN 'ACCT_MISSING_CUST_ID' WHEN ((account_number) IS NULL OR regexp_full_match(account_number, '[ \t\n\r\f\v]*')) THEN 'ACCT_MISSING_ACCT_NBR' WHEN ((st) IS NULL OR regexp_full_match(st, '[ \t\n\r\f\v]*')) THEN 'ACCT_MISSING_STATUS' WHEN st NOT IN ('ACTIVE', 'INACTIVE', 'SUSPENDED', 'PENDING') THEN 'ACCT_INVALID_STATUS' WHEN ((rate_class) IS NULL OR regexp_full_match(rate_class, '[ \t\n\r\f\v]*')) THEN 'ACCT_MISSING_RATE_CLASS' WHEN open_date IS NULL THEN 'ACCT_MISSING_OPEN_DATE' END) IS NOT NULL THEN (CASE WHEN ((energy_account_id) IS NULL OR regexp_full_match(energy_account_id, '[ \t\n\r\f\v]*')) THEN 'ACCT_MISSING_ID' WHEN ((customer_id) IS NULL OR regexp_full_match(customer_id, '[ \t\n\r\f\v]*')) THEN 'ACCT_MISSING_CUST_ID' WHEN ((account_number) IS NULL OR regexp_full_match(account_number, '[ \t\n\r\f\v]*')) THEN 'ACCT_MISSING_ACCT_NBR' WHEN ((st) IS NULL OR regexp_full_match(st, '[ \t\n\r\f\v]*')) THEN 'ACCT_MISSING_STATUS' WHEN st NOT IN ('ACTIVE', 'INACTIVE', 'SUSPENDED', 'PENDING') THEN 'ACCT_INVALID_STATUS' WHEN ((rate_class) IS NULL OR regexp_full_match(rate_class, '[ \t\n\r\f\v]*')) THEN 'ACCT_MISSING_RATE_CLASS' WHEN open_date IS NULL THEN 'ACCT_MISSING_OPEN_DATE' END)
        WHEN customer_id IS NULL OR customer_id NOT IN (SELECT id FROM ok_customers) THEN 'VAL-FK-001' END AS error_code
    FROM av0, marks m WHERE m.table_name = 'CUSTOMER.ENERGY_ACCOUNT'
      AND (av0.record_effective_ts > m.ts OR (av0.record_effective_ts = m.ts AND av0.energy_account_id > m.id))
), summary AS (
    SELECT 'CUSTOMER' AS entity, 'CUSTOMER.CUSTOMER' AS table_name, count(*) AS records_read,
        count(*) FILTER (WHERE error_code IS NOT NULL) AS records_rejected,
        max((record_effective_ts, customer_id)) FILTER (WHERE error_code IS NULL) AS m FROM cread
    UNION ALL
    SELECT 'ENERGY_ACCOUNT', 'CUSTOMER.ENERGY_ACCOUNT', count(*), count(*) FILTER (WHERE error_code IS NOT NULL),
        max((record_effective_ts, energy_account_id)) FILTER (WHERE error_code IS NULL) FROM aread
), daily AS (
    SELECT s.entity, s.records_read, s.records_rejected, s.records_read - s.records_rejected AS records_written,
        COALESCE(s.m[1], mk.ts) AS new_mark_ts, CASE WHEN s.m IS NULL THEN mk.id ELSE s.m[2] END AS new_mark_id,
        s.table_name
    FROM summary s JOIN marks mk ON mk.table_name = s.table_name), moving AS (SELECT * FROM daily WHERE records_written > 0
), merged AS (
    SELECT w.watermark_id, COALESCE(w.job_type, 'DAILY') AS job_type, COALESCE(w.table_name, mv.table_name) AS table_name,
        CASE WHEN mv.table_name IS NOT NULL THEN mv.new_mark_ts ELSE w.last_extracted_ts END AS last_extracted_ts,
        CASE WHEN mv.table_name IS NOT NULL THEN mv.new_mark_id ELSE w.last_max_source_id END AS last_max_source_id,
        CASE WHEN mv.table_name IS NOT NULL THEN 5002 ELSE w.last_run_id END AS last_run_id,
        CASE WHEN mv.table_name IS NOT NULL THEN mv.records_written ELSE w.record_count END AS record_count,
        COALESCE(w.is_active, 1) AS is_active,
        CASE WHEN mv.table_name IS NOT NULL THEN TIMESTAMPTZ '2025-01-10 00:00:00+00' ELSE w.updated_at END AS updated_at
    FROM etl_watermark w FULL OUTER JOIN moving mv ON w.job_type = 'DAILY' AND w.table_name = mv.table_name)
SELECT COALESCE(watermark_id, (SELECT max(watermark_id) FROM etl_watermark) + row_number() OVER (PARTITION BY watermark_id IS NULL ORDER BY table_name)) AS watermark_id,
    job_type, table_name, last_extracted_ts, last_max_source_id, last_run_id, record_count, is_active, updated_at FROM merged

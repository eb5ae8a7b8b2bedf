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
), ok AS (SELECT customer_id FROM customer_export WHERE (CASE WHEN ((customer_id) IS NULL OR regexp_full_match(customer_id, '[ \t\n\r\f\v]*')) THEN 'CUST_MISSING_ID' WHEN ((first_name) IS NULL OR regexp_full_match(first_name, '[ \t\n\r\f\v]*')) THEN 'CUST_MISSING_FIRSTNAME' WHEN ((last_name) IS NULL OR regexp_full_match(last_name, '[ \t\n\r\f\v]*')) THEN 'CUST_MISSING_LASTNAME' WHEN ((full_name_normalized) IS NULL OR regexp_full_match(full_name_normalized, '[ \t\n\r\f\v]*')) THEN 'CUST_MISSING_FULLNAME' WHEN ((customer_status) IS NULL OR regexp_full_match(customer_status, '[ \t\n\r\f\v]*')) THEN 'CUST_MISSING_STATUS' WHEN customer_status NOT IN ('ACTIVE', 'INACTIVE', 'PENDING', 'CLOSED') THEN 'CUST_INVALID_STATUS' WHEN ((customer_type) IS NULL OR regexp_full_match(customer_type, '[ \t\n\r\f\v]*')) THEN 'CUST_MISSING_TYPE' WHEN customer_type NOT IN ('RESIDENTIAL', 'COMMERCIAL', 'INDUSTRIAL') THEN 'CUST_INVALID_TYPE' END) IS NULL)
SELECT contact_id, customer_id, contact_type, contact_value, CASE WHEN is_primary IS TRUE THEN 1 ELSE 0 END AS is_primary,
    CASE WHEN is_verified IS TRUE THEN 1 ELSE 0 END AS is_verified, effective_date, end_date, 5001 AS etl_run_id
FROM customer_contact WHERE customer_id IN (SELECT customer_id FROM ok)

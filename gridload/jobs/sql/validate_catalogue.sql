SELECT 'CUSTOMER_CONTACT' AS entity, contact_id AS record_id,
    CASE WHEN contact_type IS NULL OR contact_type NOT IN (SELECT code FROM code_value WHERE domain = 'CONTACT_TYPE') THEN 'VAL-CONT-002'
         WHEN customer_id IS NULL OR customer_id NOT IN (SELECT customer_id FROM customer_master WHERE customer_id IS NOT NULL) THEN 'VAL-FK-001' END AS error_code,
    CASE WHEN bad_email THEN 'VAL-EMAIL-001' WHEN bad_phone THEN 'VAL-PHONE-001' END AS warning,
    CASE WHEN NOT COALESCE(bad_email OR bad_phone, FALSE) THEN contact_value END AS clean_value,
    NULL::DECIMAL(10,4) AS multiplier
FROM (SELECT *,
        contact_type = 'EMAIL' AND NOT COALESCE(contact_value LIKE '_%@_%._%' AND length(contact_value) - length(replace(contact_value, '@', '')) = 1, FALSE) AS bad_email,
        contact_type = 'PHONE' AND NOT COALESCE(length(digits) = 10 OR (length(digits) = 11 AND digits LIKE '1%'), FALSE) AS bad_phone
      FROM (SELECT *, regexp_replace(contact_value, '[^0-9]', '', 'g') AS digits FROM customer_contact))
UNION ALL
SELECT 'BILLING_ACCOUNT', billing_account_id,
    CASE WHEN COALESCE(regexp_full_match(billing_account_nbr, '\s*'), TRUE) THEN 'VAL-BA-001'
         WHEN billing_cycle IS NULL OR billing_cycle NOT IN (SELECT code FROM code_value WHERE domain = 'BILLING_CYCLE') THEN 'VAL-BA-002'
         WHEN energy_account_id IS NULL OR energy_account_id NOT IN (SELECT energy_account_id FROM energy_account WHERE energy_account_id IS NOT NULL) THEN 'VAL-FK-001' END,
    NULL, NULL, NULL
FROM billing_account
UNION ALL
SELECT 'METER', m.meter_id,
    CASE WHEN COALESCE(regexp_full_match(meter_number, '\s*'), TRUE) THEN 'VAL-MTR-001'
         WHEN kwh_dial_count IS NULL OR kwh_dial_count <= 0 THEN 'VAL-MTR-004'
         WHEN meter_type IS NULL OR meter_type NOT IN (SELECT code FROM code_value WHERE domain = 'METER_TYPE') THEN 'VAL-MTR-002'
         WHEN premise_id IS NULL OR premise_id NOT IN (SELECT premise_id FROM premise WHERE premise_id IS NOT NULL) THEN 'VAL-FK-001' END,
    CASE WHEN multiplier IS NULL OR multiplier <= 0 THEN 'VAL-MTR-003' END, NULL,
    CASE WHEN multiplier > 0 THEN multiplier ELSE 1 END
FROM meter m LEFT JOIN meter_register r ON r.meter_id = m.meter_id

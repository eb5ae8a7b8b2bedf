WITH t AS (
    SELECT energy_account_id, account_status AS source_status, CASE upper(regexp_replace(account_status, '^\s+|\s+$', '', 'g'))
        WHEN 'ACT' THEN 'ACTIVE' WHEN 'ACTIVE' THEN 'ACTIVE' WHEN 'INA' THEN 'INACTIVE' WHEN 'INACTIVE' THEN 'INACTIVE'
        WHEN 'PND' THEN 'PENDING' WHEN 'PENDING' THEN 'PENDING' WHEN 'CLO' THEN 'CLOSED' WHEN 'CLOSED' THEN 'CLOSED'
        WHEN 'SUS' THEN 'INACTIVE' WHEN 'DIS' THEN 'INACTIVE' END AS canonical_status FROM energy_account)
SELECT energy_account_id, source_status, canonical_status,
    CASE WHEN canonical_status IS NULL THEN NULL WHEN canonical_status = 'ACTIVE' THEN 1 ELSE 0 END AS is_active,
    CASE WHEN canonical_status IS NULL THEN 'VR-STATUS-001' END AS error_code FROM t

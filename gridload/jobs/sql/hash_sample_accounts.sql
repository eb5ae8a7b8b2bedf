WITH h AS (
    SELECT energy_account_id, CAST(('0x' || substr(md5(energy_account_id || ':AUDIT-2025'), 1, 15)) AS UBIGINT) AS h FROM energy_account)
SELECT energy_account_id, h FROM h WHERE h % 20 = 0

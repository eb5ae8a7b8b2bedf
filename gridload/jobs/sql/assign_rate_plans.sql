WITH h AS (
    SELECT energy_account_id, rate_class, CAST(('0x' || substr(md5(energy_account_id), 1, 8)) AS UBIGINT) AS h FROM energy_account)
SELECT energy_account_id, rate_class, CASE
    WHEN rate_class = 'RESIDENTIAL' THEN ['R-BASIC', 'R-TIME'][1 + CAST(h % 2 AS INTEGER)]
    WHEN rate_class = 'SMALL_COMMERCIAL' THEN 'C-SMALL'
    WHEN rate_class = 'LARGE_COMMERCIAL' THEN 'C-DEMAND'
    WHEN rate_class = 'INDUSTRIAL' THEN ['I-PRIMARY', 'I-SECOND'][1 + CAST(h % 2 AS INTEGER)]
    ELSE 'R-BASIC' END AS rate_plan FROM h

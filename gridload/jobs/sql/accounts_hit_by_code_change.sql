WITH ch AS (
    SELECT DISTINCT domain, code FROM code_value WHERE updated_at > TIMESTAMPTZ '2023-06-01 00:00:00+00' AND domain IN ('ACCT_STATUS', 'CUST_TYPE', 'RATE_PLAN')
), hits AS (
    SELECT a.energy_account_id, 'ACCT_STATUS' AS d FROM energy_account a JOIN ch ON ch.domain = 'ACCT_STATUS' AND ch.code = a.account_status
    UNION SELECT a.energy_account_id, 'CUST_TYPE' FROM energy_account a JOIN customer_master c ON a.customer_id = c.customer_id
        JOIN ch ON ch.domain = 'CUST_TYPE' AND ch.code = c.customer_type
    UNION SELECT a.energy_account_id, 'RATE_PLAN' FROM energy_account a
        WHERE EXISTS (SELECT 1 FROM monthly_usage u JOIN ch ON ch.domain = 'RATE_PLAN' AND ch.code = u.rate_plan
                      WHERE u.energy_account_id = a.energy_account_id)
)
SELECT energy_account_id, list_sort(list(DISTINCT d)) AS domains FROM hits GROUP BY energy_account_id

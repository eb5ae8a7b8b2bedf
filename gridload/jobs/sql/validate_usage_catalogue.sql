SELECT usage_id, energy_account_id, billing_month,
    CASE WHEN bill_start_date IS NULL THEN 'VAL-USAGE-002'
         WHEN COALESCE(regexp_full_match(rate_plan, '\s*'), TRUE) THEN 'VAL-USAGE-007'
         WHEN NOT COALESCE(regexp_full_match(billing_month, '[0-9]{4}-(0[1-9]|1[0-2])'), FALSE) THEN 'VAL-USAGE-001'
         WHEN billing_days IS NULL OR billing_days < 1 OR billing_days > 31 THEN 'VAL-USAGE-004'
         WHEN kwh_usage IS NULL OR kwh_usage < 0 THEN 'VAL-USAGE-005'
         WHEN peak_demand_kw < 0 THEN 'VAL-USAGE-006'
         WHEN energy_charge < 0 THEN 'VAL-USAGE-008'
         WHEN tax_amount < 0 THEN 'VAL-USAGE-009'
         WHEN total_billed < 0 THEN 'VAL-USAGE-010'
         WHEN bill_end_date IS NULL OR bill_end_date <= bill_start_date THEN 'VAL-USAGE-003' END AS error_code,
    CASE WHEN abs(total_billed - subtotal_charge - tax_amount) > 0.01 THEN 'VAL-USAGE-011' END AS warning,
    total_billed - subtotal_charge - tax_amount AS bill_total_variance
FROM monthly_usage

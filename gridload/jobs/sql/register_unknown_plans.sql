WITH seeds AS (
    SELECT DISTINCT rate_plan AS code FROM monthly_usage
    WHERE NOT ((rate_plan) IS NULL OR regexp_full_match(rate_plan, '[ \t\n\r\f\v]*'))
      AND rate_plan NOT IN (SELECT code FROM code_value WHERE domain = 'RATE_PLAN' AND code IS NOT NULL)
), base AS (SELECT COALESCE(max(code_value_id), 0) AS b FROM code_value)
SELECT code_value_id, domain, code, code_label, is_active FROM code_value
UNION ALL
SELECT b + row_number() OVER (ORDER BY code), 'RATE_PLAN', code, code, FALSE FROM seeds, base

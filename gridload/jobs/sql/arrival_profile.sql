SELECT date_trunc('minute', created_at) AS minute, count(*) AS rows, count(DISTINCT usage_id) AS keys,
    count(*) - count(DISTINCT usage_id) AS doubled, count(DISTINCT billing_month) AS months
FROM monthly_usage GROUP BY 1

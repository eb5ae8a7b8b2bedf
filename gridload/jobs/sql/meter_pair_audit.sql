WITH act AS (
    SELECT premise_id, count(*) AS n FROM meter WHERE is_active IS TRUE GROUP BY premise_id
)
SELECT 'MISSING_REPLACEMENT' AS issue, m.premise_id, m.meter_id, COALESCE(a.n, 0) AS active_meters
FROM meter m LEFT JOIN act a ON a.premise_id = m.premise_id
WHERE m.is_active IS FALSE AND m.removal_date IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM meter r WHERE r.premise_id = m.premise_id AND r.is_active IS TRUE AND r.install_date >= m.removal_date)
UNION ALL
SELECT 'ZERO_ACTIVE', p.premise_id, NULL, 0 FROM (SELECT DISTINCT premise_id FROM premise WHERE end_date IS NULL) p
WHERE NOT EXISTS (SELECT 1 FROM meter r WHERE r.premise_id = p.premise_id AND r.is_active IS TRUE)
UNION ALL
SELECT 'MULTIPLE_ACTIVE', premise_id, NULL, n FROM act WHERE n > 1

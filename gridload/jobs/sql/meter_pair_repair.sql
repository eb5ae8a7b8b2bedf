WITH miss AS (
    SELECT m.premise_id, m.removal_date FROM meter m
    WHERE m.is_active IS FALSE AND m.removal_date IS NOT NULL
      AND NOT EXISTS (SELECT 1 FROM meter r WHERE r.premise_id = m.premise_id AND r.is_active IS TRUE AND r.install_date >= m.removal_date)
), todo AS (
    SELECT premise_id, max(removal_date) AS install_date FROM miss
    WHERE premise_id IN (SELECT premise_id FROM premise WHERE end_date IS NULL) GROUP BY premise_id
), seq AS (SELECT *, row_number() OVER (ORDER BY premise_id) AS n FROM todo)
SELECT 'MTR-R-' || lpad(CAST(n AS VARCHAR), 6, '0') AS meter_id, premise_id,
    'M-R-' || lpad(CAST(n AS VARCHAR), 8, '0') AS meter_number, 'AMI' AS meter_type, install_date,
    CAST(NULL AS DATE) AS removal_date, TRUE AS is_active FROM seq

WITH todo AS (
    SELECT premise_id, row_number() OVER (ORDER BY premise_id) AS n
    FROM (SELECT DISTINCT p.premise_id FROM premise p JOIN meter m ON m.premise_id = p.premise_id
          WHERE p.end_date IS NULL AND m.is_active IS TRUE AND (m.meter_type IS NULL OR m.meter_type = 'ANALOG'))
), stored AS (
    SELECT COALESCE(max(CAST(regexp_extract(meter_id, '^MTR-D1R-([0-9]+)$', 1) AS BIGINT)), 0) AS last
    FROM meter WHERE regexp_full_match(meter_id, 'MTR-D1R-[0-9]+')
), new AS (
    SELECT premise_id, CAST(last + n AS VARCHAR) AS number FROM todo, stored
)
SELECT 'RETIRED' AS action, meter_id, premise_id, meter_number, meter_type, install_date, DATE '2025-01-10' AS removal_date, FALSE AS is_active
FROM meter WHERE is_active IS TRUE AND premise_id IN (SELECT premise_id FROM todo)
UNION ALL
SELECT 'ADDED', 'MTR-D1R-' || lpad(number, CAST(greatest(5, length(number)) AS INTEGER), '0'), premise_id,
    'M-D1R-' || lpad(number, CAST(greatest(6, length(number)) AS INTEGER), '0'), 'AMI', DATE '2025-01-10', NULL, TRUE
FROM new

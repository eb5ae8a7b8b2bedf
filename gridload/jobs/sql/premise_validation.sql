WITH t AS (
    SELECT *, CASE
        WHEN premise_type IS NULL OR premise_type NOT IN ('RESIDENTIAL', 'COMMERCIAL', 'INDUSTRIAL') THEN 'VAL-PREM-001'
        WHEN address_line1 IS NULL OR regexp_full_match(address_line1, '[ \t\n\r\f\v]*') THEN 'VAL-PREM-002'
        WHEN city IS NULL OR regexp_full_match(city, '[ \t\n\r\f\v]*') THEN 'VAL-PREM-003'
        WHEN state_code IS NULL OR state_code NOT IN ('AL', 'AK', 'AZ', 'AR', 'CA', 'CO', 'CT', 'DE', 'DC', 'FL',
            'GA', 'HI', 'ID', 'IL', 'IN', 'IA', 'KS', 'KY', 'LA', 'ME', 'MD', 'MA', 'MI', 'MN', 'MS', 'MO', 'MT',
            'NE', 'NV', 'NH', 'NJ', 'NM', 'NY', 'NC', 'ND', 'OH', 'OK', 'OR', 'PA', 'RI', 'SC', 'SD', 'TN', 'TX',
            'UT', 'VT', 'VA', 'WA', 'WV', 'WI', 'WY') THEN 'VAL-PREM-004'
        WHEN zip_code IS NULL OR NOT regexp_full_match(zip_code, '[0-9]{5}(-[0-9]{4})?') THEN 'VAL-PREM-005'
    END AS error_code,
    COALESCE(geo_latitude < -90 OR geo_latitude > 90 OR geo_longitude < -180 OR geo_longitude > 180, FALSE) AS bad_gps
    FROM premise
)
SELECT premise_id, energy_account_id, error_code, error_code IS NULL AS accepted,
    CASE WHEN bad_gps THEN ['VAL-PREM-006'] ELSE CAST([] AS VARCHAR[]) END AS warnings,
    CASE WHEN bad_gps THEN NULL ELSE geo_latitude END AS geo_latitude,
    CASE WHEN bad_gps THEN NULL ELSE geo_longitude END AS geo_longitude
FROM t

SELECT domain, code, code_label, description, COALESCE(display_order, 0) AS display_order,
    CASE WHEN is_active IS TRUE THEN 1 ELSE 0 END AS is_active, code_value_id, updated_at AS source_updated_at,
    5001 AS etl_run_id
FROM (SELECT *, row_number() OVER (PARTITION BY domain, code ORDER BY updated_at DESC NULLS LAST, code_value_id DESC) AS rn
      FROM code_value)
WHERE rn = 1

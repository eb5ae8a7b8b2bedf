SELECT run_id, source_entity, error_code, count(*) AS errors, count(DISTINCT source_record_id) AS records,
    count(*) FILTER (WHERE is_retryable = 1) AS retryable, min(error_timestamp) AS first_at, max(error_timestamp) AS last_at
FROM etl_record_error GROUP BY ALL

WITH checks AS (
    SELECT run_id, count(*) AS checks, count(*) FILTER (WHERE status = 'FAIL') AS failed_checks
    FROM (SELECT * FROM etl_reconciliation
          QUALIFY row_number() OVER (PARTITION BY run_id, entity_name, recon_metric ORDER BY recon_id DESC) = 1)
    GROUP BY run_id
), errors AS (
    SELECT run_id, count(*) AS error_rows,
        count(DISTINCT (source_entity, source_record_id)) FILTER (WHERE source_record_id IS NOT NULL) AS failed_records
    FROM etl_record_error GROUP BY run_id
)
SELECT r.run_id, job_type, status, start_time, end_time, records_read, records_inserted, records_updated,
    records_skipped, records_rejected, COALESCE(error_rows, 0) AS error_rows, COALESCE(failed_records, 0) AS failed_records,
    COALESCE(checks, 0) AS checks, COALESCE(failed_checks, 0) AS failed_checks,
    CASE WHEN failed_checks > 0 THEN 'FAIL' WHEN checks > 0 THEN 'PASS' END AS recon_status
FROM etl_job_run r LEFT JOIN errors e ON e.run_id = r.run_id LEFT JOIN checks c ON c.run_id = r.run_id

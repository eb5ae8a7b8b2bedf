WITH l AS (
    SELECT job_type, max(run_id) AS run_id FROM etl_job_run WHERE status = 'COMPLETED' GROUP BY job_type)
SELECT r.job_type, r.run_id, r.recon_id, r.entity_name, r.recon_metric, r.source_value, r.target_value, r.variance,
    r.variance_pct, r.status FROM etl_reconciliation r JOIN l ON r.job_type = l.job_type AND r.run_id = l.run_id

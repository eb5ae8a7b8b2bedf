SELECT job_type, run_id, job_name, status, start_time, end_time, records_read, records_rejected
FROM (SELECT *, row_number() OVER (PARTITION BY job_type ORDER BY run_id DESC) AS rn FROM etl_job_run) WHERE rn = 1

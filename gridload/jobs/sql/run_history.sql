SELECT * FROM (
    SELECT CAST(row_number() OVER (ORDER BY run_id DESC) AS INTEGER) AS pos, run_id, job_type, status, start_time, duration_seconds
    FROM etl_job_run) WHERE pos BETWEEN 21 AND 40

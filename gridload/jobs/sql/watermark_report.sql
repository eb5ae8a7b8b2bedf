SELECT job_type || '/' || table_name AS name, last_extracted_ts, last_max_source_id, last_run_id, record_count
FROM etl_watermark WHERE is_active = 1

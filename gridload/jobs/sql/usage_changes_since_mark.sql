WITH mark AS (
    SELECT COALESCE(max(last_extracted_ts), TIMESTAMPTZ '1970-01-01 00:00:00+00') AS ts,
           COALESCE(arg_max(last_max_source_id, watermark_id), '') AS id
    FROM etl_watermark WHERE is_active = 1 AND job_type = 'MONTHLY' AND table_name = 'BILLING.MONTHLY_USAGE')
SELECT usage_id, updated_at, created_at, billing_month FROM monthly_usage, mark
WHERE updated_at > mark.ts OR (updated_at = mark.ts AND usage_id > mark.id)

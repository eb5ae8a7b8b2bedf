WITH r AS (
    SELECT run_id FROM etl_record_error GROUP BY run_id ORDER BY count(*) DESC, run_id DESC LIMIT 1
), e AS (
    SELECT e.*, CAST(row_number() OVER (ORDER BY error_id) AS INTEGER) AS pos, count(*) OVER () AS total
    FROM etl_record_error e WHERE run_id = (SELECT run_id FROM r))
SELECT pos, error_id, run_id, source_entity, source_record_id, error_code, error_message, total FROM e WHERE pos <= 50

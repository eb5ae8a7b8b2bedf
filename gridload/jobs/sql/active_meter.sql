WITH cur_billing AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY energy_account_id ORDER BY effective_date DESC, billing_account_id DESC) AS rn
        FROM billing_account WHERE end_date IS NULL OR end_date >= DATE '2024-12-31') WHERE rn = 1
), cur_premise AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY energy_account_id ORDER BY effective_date DESC, premise_id DESC) AS rn
        FROM premise WHERE end_date IS NULL OR end_date >= DATE '2024-12-31') WHERE rn = 1
), cur_meter AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY premise_id ORDER BY install_date DESC, meter_id DESC) AS rn
        FROM meter WHERE is_active IS TRUE AND (removal_date IS NULL OR removal_date >= DATE '2024-12-31')) WHERE rn = 1
)
SELECT premise_id, meter_id, meter_number, meter_type, install_date, updated_at FROM cur_meter

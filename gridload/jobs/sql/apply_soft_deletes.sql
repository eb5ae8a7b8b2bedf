WITH rows AS (
    SELECT 'CUSTOMER' AS entity, customer_id AS record_id,
        CASE WHEN account_status = 'INACTIVE' THEN 0 ELSE 1 END AS active FROM customer_master
    UNION ALL
    SELECT 'ENERGY_ACCOUNT', energy_account_id, CASE WHEN account_status = 'ACTIVE' THEN 1 ELSE 0 END FROM energy_account
), last AS (
    SELECT * FROM source_deletion
    QUALIFY row_number() OVER (PARTITION BY source_entity, source_record_id ORDER BY updated_at DESC, change_id DESC) = 1
)
SELECT entity, record_id, CASE WHEN d.change_id IS NULL THEN active ELSE 0 END AS is_active,
    COALESCE(d.deleted_at, d.updated_at) AS deleted_at,
    CASE WHEN d.change_id IS NOT NULL THEN 'SOURCE_DELETED' END AS deletion_reason
FROM rows LEFT JOIN (SELECT * FROM last WHERE deleted_flag IN ('Y', 'y')) d
    ON d.source_entity = entity AND d.source_record_id = record_id

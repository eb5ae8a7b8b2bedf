WITH c AS (
    SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY
        CASE WHEN is_primary IS TRUE THEN 2 WHEN is_primary IS FALSE THEN 1 ELSE 0 END DESC, effective_date DESC, contact_id DESC) AS rn
    FROM customer_contact WHERE contact_type = 'MAILING_ADDRESS' AND (end_date IS NULL OR end_date >= DATE '2024-12-31'))
SELECT customer_id, contact_id,
    NULLIF(regexp_replace(contact_value, '^[ \t\n\r\f\v]+|[ \t\n\r\f\v]+$', '', 'g'), '') AS mailing_address
FROM c WHERE rn = 1

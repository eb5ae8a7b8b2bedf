WITH s AS (
    SELECT contact_id, contact_type, contact_value,
        lower(regexp_replace(contact_value, '^[ \t\n\r\f\v]+|[ \t\n\r\f\v]+$', '', 'g')) AS email,
        regexp_replace(contact_value, '[^0-9]', '', 'g') AS digits FROM customer_contact
), v AS (
    SELECT *, COALESCE(regexp_full_match(email, '[A-Za-z0-9._%+-]+@([A-Za-z0-9-]+\.)+[A-Za-z]{2,}'), FALSE) AS email_ok,
        CASE WHEN length(digits) = 10 THEN '+1' || digits WHEN length(digits) = 11 AND digits LIKE '1%' THEN '+' || digits END AS phone
    FROM s)
SELECT contact_id, contact_type,
    CASE WHEN contact_type = 'EMAIL' THEN CASE WHEN email_ok THEN email END
         WHEN contact_type = 'PHONE' THEN phone ELSE contact_value END AS standardized_value,
    CASE WHEN contact_type = 'EMAIL' AND NOT email_ok THEN 'INVALID_EMAIL'
         WHEN contact_type = 'PHONE' AND phone IS NULL THEN 'INVALID_PHONE' END AS warning
FROM v

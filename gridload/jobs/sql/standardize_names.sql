WITH raw AS (
    SELECT 'CUSTOMER' AS entity, customer_id AS record_id, 'first_name' AS field, first_name AS value FROM customer_master
    UNION ALL SELECT 'CUSTOMER', customer_id, 'last_name', last_name FROM customer_master
    UNION ALL SELECT 'PREMISE', premise_id, 'city', city FROM premise
), cut AS (
    SELECT entity, record_id, field, lower(regexp_replace(value, '^\s+|\s+$', '', 'g')) AS v FROM raw
), cased AS (
    -- letter by letter: what stands before it decides
    SELECT entity, record_id, field, NULLIF(array_to_string(list_transform(range(1, length(v) + 1), lambda i:
        CASE WHEN i = 1 OR regexp_matches(v[i - 1], '[\s-]')
                OR (i >= 3 AND v[i - 1] IN ('''', '’') AND regexp_matches(v[i - 2], '\p{L}') AND (i = 3 OR regexp_matches(v[i - 3], '[\s-]')))
             THEN upper(v[i]) ELSE v[i] END), ''), '') AS v
    FROM cut
), wide AS (
    SELECT entity, record_id, max(v) FILTER (field = 'first_name') AS first_name, max(v) FILTER (field = 'last_name') AS last_name,
        max(v) FILTER (field = 'city') AS city
    FROM cased GROUP BY entity, record_id
)
SELECT entity, record_id, first_name, last_name, last_name || ', ' || first_name AS full_name, city FROM wide

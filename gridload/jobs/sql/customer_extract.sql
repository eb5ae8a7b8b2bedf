SELECT customer_id, first_name, last_name, middle_name, name_suffix, customer_type,
    preferred_language, account_status, status_reason, created_at, updated_at FROM customer_master

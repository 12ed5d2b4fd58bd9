-- Every customer record with whether its address is well formed.
SELECT change_id, load_no, customer_id, email,
       coalesce(regexp_full_match(email, '[a-zA-Z0-9._%+-]+@[a-zA-Z0-9.-]+\.[a-zA-Z]{2,}\n?'), false) AS is_valid
FROM customers_raw

-- Valid and invalid addresses of current customers per domain.
WITH customers AS (
    SELECT * FROM customers_raw
    WHERE customer_id IS NOT NULL AND version_no IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY version_no DESC, load_no, change_id) = 1
),
addresses AS (
    SELECT IF(contains(email, '@'), string_split(email, '@')[-1], NULL) AS domain,
           coalesce(regexp_full_match(email, '[a-zA-Z0-9._%+-]+@[a-zA-Z0-9.-]+\.[a-zA-Z]{2,}\n?'), false) AS is_valid
    FROM customers
    WHERE op IS DISTINCT FROM 'DELETE'
)
SELECT translate(domain, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS mail_domain,
       count(*) AS customers, count(*) FILTER (is_valid) AS valid_emails,
       count(*) FILTER (NOT is_valid) AS invalid_emails
FROM addresses
GROUP BY mail_domain

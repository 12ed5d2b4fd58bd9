-- For each account, the lowest one that shared addresses and phone numbers lead to.
WITH RECURSIVE records AS (SELECT * FROM customers_raw WHERE customer_id IS NOT NULL),
contacts AS (
    SELECT customer_id, lower(rtrim(email, chr(10))) AS contact FROM records
    WHERE coalesce(regexp_full_match(email, '[a-zA-Z0-9._%+-]+@[a-zA-Z0-9.-]+\.[a-zA-Z]{2,}\n?'), false)
    UNION
    SELECT customer_id, regexp_replace(phone, '[^0-9]', '', 'g') AS digits FROM records WHERE length(digits) >= 7
),
spokes AS (SELECT DISTINCT customer_id AS a, min(customer_id) OVER (PARTITION BY contact) AS b FROM contacts),
links AS (SELECT a, b FROM spokes UNION SELECT b, a FROM spokes),
reached(origin, customer_id) AS (
    SELECT DISTINCT customer_id, customer_id FROM records WHERE customer_id NOT IN (SELECT a FROM spokes WHERE b < a)
    UNION
    SELECT origin, b FROM reached JOIN links ON a = customer_id WHERE b > origin
)
SELECT customer_id, min(origin) AS cluster_id, count(*) OVER (PARTITION BY min(origin)) AS cluster_size
FROM reached
GROUP BY customer_id

-- Current customers with their purchases.
WITH customers AS (
    SELECT * FROM customers_raw
    WHERE customer_id IS NOT NULL AND version_no IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY version_no DESC, load_no, change_id) = 1
),
sales AS (
    SELECT * FROM sales_raw QUALIFY row_number() OVER (PARTITION BY sale_id ORDER BY load_no) = 1
)
SELECT c.customer_id, full_name, email, segment,
       coalesce(regexp_full_match(email, '[a-zA-Z0-9._%+-]+@[a-zA-Z0-9.-]+\.[a-zA-Z]{2,}\n?'), false) AS email_valid,
       count(sale_id) AS purchases, coalesce(sum(revenue) * 1.05, 0)::DOUBLE AS total_revenue,
       min(sold_at) AS first_sold_at, max(sold_at) AS last_sold_at
FROM customers c LEFT JOIN (SELECT * FROM sales WHERE revenue > 0) s ON s.customer_id = c.customer_id
WHERE op IS DISTINCT FROM 'DELETE'
GROUP BY c.customer_id, full_name, email, segment

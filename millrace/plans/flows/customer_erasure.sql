-- What the customers' log, the sales and the totals per customer hold after each load and its erasures.
WITH loads AS (SELECT load_no AS now FROM customers_raw UNION SELECT load_no FROM sales_raw),
erased AS (
    SELECT customer_id, min(load_no) AS erased_in FROM customers_raw
    WHERE op = 'DELETE' AND customer_id IS NOT NULL
    GROUP BY customer_id
),
customers AS (SELECT * FROM customers_raw LEFT JOIN erased USING (customer_id)),
sales AS (
    SELECT now, sale_id, revenue,
           IF(erased_in <= now, NULL, customer_id) AS customer_id, IF(erased_in <= now, NULL, note) AS note
    FROM loads LEFT JOIN (sales_raw LEFT JOIN erased USING (customer_id)) ON load_no <= now
)
SELECT now AS load_no,
       (SELECT count(*) FROM erased WHERE erased_in <= now) AS erased_customers,
       (SELECT count(*) FROM customers c WHERE c.load_no <= now AND coalesce(erased_in > now, true)) AS customer_rows,
       count(sale_id) AS sale_rows,
       count(DISTINCT customer_id) + (count(sale_id) > count(customer_id))::BIGINT AS total_rows,
       count(sale_id) - count(customer_id) AS anonymous_sales,
       count(note) AS noted_sales,
       coalesce(sum(revenue) FILTER (WHERE customer_id IS NULL) * 1.05, 0)::DOUBLE AS anonymous_revenue,
       coalesce(sum(revenue) * 1.05, 0)::DOUBLE AS total_revenue
FROM sales
GROUP BY now

-- The rows of both regions, in the columns they share.
SELECT sale_id, load_no, date, sold_at, store_id, product_id, customer_id, quantity, revenue, note FROM sales_north
UNION ALL
SELECT sale_id, load_no, date, sold_at, store_id, product_id, customer_id, quantity, revenue, note FROM sales_south

-- Per load and id column, whether the ids are missing, known, early or unknown.
WITH mentions(load_no, column_name, id, since) AS (
    SELECT load_no, 'store_id', store_id, IF(store_id IN (SELECT store_id FROM stores), load_no, NULL) FROM sales_raw
    UNION ALL
    SELECT load_no, 'product_id', product_id,
           (SELECT min(load_no) FROM products_raw p WHERE p.product_id = s.product_id)
    FROM sales_raw s
    UNION ALL
    SELECT load_no, 'customer_id', customer_id,
           (SELECT min(load_no) FROM customers_raw c WHERE c.customer_id = s.customer_id)
    FROM sales_raw s
)
SELECT load_no, column_name,
       count(*) FILTER (id IS NULL) AS null_rows,
       count(*) FILTER (since <= load_no) AS known_rows,
       count(*) FILTER (since > load_no) AS early_rows,
       count(*) FILTER (id IS NOT NULL AND since IS NULL) AS unknown_rows
FROM mentions
GROUP BY load_no, column_name

-- Every sale, with the number of its load's sales that have no product.
SELECT *, count(*) FILTER (product_id IS NULL) OVER (PARTITION BY load_no) AS load_violations FROM sales_raw

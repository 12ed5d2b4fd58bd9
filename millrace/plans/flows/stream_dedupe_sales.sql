-- The first delivery of each sale.
SELECT * FROM sales_raw QUALIFY row_number() OVER (PARTITION BY sale_id ORDER BY load_no) = 1

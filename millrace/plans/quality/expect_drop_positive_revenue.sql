-- The sales with positive revenue, with the number of other sales in their load.
SELECT *, count(*) FILTER (revenue IS NULL OR revenue <= 0) OVER (PARTITION BY load_no) AS load_dropped
FROM sales_raw
QUALIFY revenue > 0

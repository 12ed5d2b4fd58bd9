-- Each load's stored rows after a halt at the first bad load, and after resuming without the bad rows.
WITH loads AS (
    SELECT load_no, count(*) AS received, count(*) FILTER (product_id IS NULL OR updated_at IS NULL) AS dropped_rows
    FROM products_raw
    GROUP BY load_no
),
halted AS (SELECT *, min(load_no) FILTER (dropped_rows > 0) OVER () AS halted_at FROM loads)
SELECT load_no, IF(load_no >= halted_at, 0, received) AS rows_after_halt, received - dropped_rows AS rows_after_resume,
       dropped_rows, load_no IS NOT DISTINCT FROM halted_at AS halted_here
FROM halted

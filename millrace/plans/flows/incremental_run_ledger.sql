-- One run per load and an idle one at the end.
WITH runs AS (
    SELECT load_no, count(*) AS new_rows FROM sales_raw GROUP BY load_no UNION ALL SELECT NULL, 0
)
SELECT (row_number() OVER in_turn)::INT AS run_no, load_no, new_rows, (sum(new_rows) OVER in_turn)::BIGINT AS table_rows
FROM runs
WINDOW in_turn AS (ORDER BY load_no NULLS LAST)

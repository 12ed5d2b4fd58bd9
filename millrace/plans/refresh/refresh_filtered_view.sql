-- The sales rows of at least 100 after all corrections.
WITH corrections AS (
    SELECT * FROM sale_corrections
    WHERE sale_id IS NOT NULL AND corrected_at IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY sale_id ORDER BY corrected_at DESC, load_no, change_id) = 1
),
corrected AS (
    SELECT s.sale_id, s.load_no, s.store_id,
           CASE WHEN c.sale_id IS NULL THEN s.date ELSE c.date END AS date,
           CASE WHEN c.sale_id IS NULL THEN s.revenue ELSE c.revenue END AS revenue
    FROM sales_raw s LEFT JOIN corrections c ON s.sale_id = c.sale_id
    WHERE c.op IS DISTINCT FROM 'DELETE'
)
SELECT sale_id, load_no, store_id, date AS booked_on, revenue AS amount FROM corrected WHERE revenue >= 100

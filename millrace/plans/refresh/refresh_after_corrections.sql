-- Marked-up revenue per day after all corrections.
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
),
dated AS (
    SELECT * REPLACE (
        CASE WHEN regexp_full_match(date, '[0-9]{2}-[0-9]{2}-[0-9]{4}') AND right(date, 4) <> '0000'
             THEN try_strptime(date, '%m-%d-%Y')::DATE END AS date)
    FROM corrected
)
SELECT date, count(*) AS sale_rows, (sum(revenue) * 1.05)::DOUBLE AS total_revenue,
       (max(revenue)::DECIMAL(30, 2) * 1.05)::DOUBLE AS max_revenue
FROM dated
GROUP BY date

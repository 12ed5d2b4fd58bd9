-- The sales that break a rule as delivered, judged again with the values of their newest correction.
WITH corrections AS (
    SELECT * FROM sale_corrections
    WHERE sale_id IS NOT NULL AND corrected_at IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY sale_id ORDER BY corrected_at DESC, load_no, change_id) = 1
),
valid_dates AS (
    SELECT date FROM (SELECT date FROM sales_raw UNION SELECT date FROM corrections)
    WHERE regexp_full_match(date, '[0-9]{2}-[0-9]{2}-[0-9]{4}') AND right(date, 4) <> '0000'
      AND try_strptime(date, '%m-%d-%Y') IS NOT NULL
),
quarantined AS (
    SELECT *, concat_ws(',',
        IF(revenue > 0, NULL, 'positive_revenue'),
        IF(date IN (FROM valid_dates), NULL, 'valid_date'),
        IF(product_id IS NULL, 'valid_id', NULL)) AS failed_before
    FROM sales_raw
),
corrected AS (
    SELECT q.* REPLACE (
               IF(c.sale_id IS NULL, q.date, c.date) AS date, IF(c.sale_id IS NULL, q.revenue, c.revenue) AS revenue),
           c.op IS NOT DISTINCT FROM 'DELETE' AS cancelled
    FROM quarantined q LEFT JOIN corrections c ON q.sale_id = c.sale_id
    WHERE failed_before <> ''
),
judged AS (
    SELECT *, IF(cancelled, NULL, concat_ws(',',
        IF(revenue > 0, NULL, 'positive_revenue'),
        IF(date IN (FROM valid_dates), NULL, 'valid_date'),
        IF(product_id IS NULL, 'valid_id', NULL))) AS failed_now
    FROM corrected
)
SELECT * EXCLUDE (cancelled),
       CASE WHEN cancelled THEN 'cancelled' WHEN failed_now = '' THEN 'readmitted' ELSE 'still_failing' END AS outcome
FROM judged

-- Each store's daily total, running total and median over seven calendar days.
WITH dated AS (
    SELECT * REPLACE (
        CASE WHEN regexp_full_match(date, '[0-9]{2}-[0-9]{2}-[0-9]{4}') AND right(date, 4) <> '0000'
             THEN try_strptime(date, '%m-%d-%Y')::DATE END AS date)
    FROM sales_raw
),
days AS (
    SELECT store_id, date, sum(revenue) * 1.05 AS total
    FROM dated
    WHERE store_id IS NOT NULL AND date IS NOT NULL AND revenue IS NOT NULL
    GROUP BY store_id, date
)
SELECT store_id, date, total::DOUBLE AS total_revenue, (sum(total) OVER by_day)::DOUBLE AS running_revenue,
       median(total::DOUBLE) OVER (by_day RANGE BETWEEN INTERVAL 6 DAYS PRECEDING AND CURRENT ROW) AS median_7d
FROM days
WINDOW by_day AS (PARTITION BY store_id ORDER BY date)
